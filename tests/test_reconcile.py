import hashlib

from pyspark.sql import functions as F

from tierlake.operators import reconcile as rc


def test_row_hash_laws(spark):
    df = spark.createDataFrame([(1, "Alice", 100.5), (2, "Alice", 100.5), (3, "Alice", 999.99)],
                               "id bigint, name string, balance double")
    h = [r.row_hash for r in rc.with_row_hash(df).orderBy("id").collect()]
    assert h[0] == h[1] and h[0] != h[2]
    swapped = df.select("balance", "name", "id")
    assert rc.with_row_hash(swapped).orderBy("id").first().row_hash == h[0]
    assert h[0] == hashlib.sha256(b"balance:100.5|name:Alice").hexdigest()


def test_row_hash_text_of_decimals_timestamps_and_null(spark):
    df = spark.sql("SELECT 1L AS id, CAST(12.5 AS DECIMAL(10,2)) AS d, TIMESTAMP'2024-01-02 03:04:05' AS t, "
                   "CAST(NULL AS STRING) AS s")
    got = rc.with_row_hash(df).first().row_hash
    assert got == hashlib.sha256(b"d:12.50|s:|t:2024-01-02 03:04:05").hexdigest()


def test_checksum_ignores_order_but_not_repeats(spark):
    a = spark.createDataFrame([(i, f"v{i}") for i in range(50)], "id bigint, v string")
    b = a.orderBy(F.desc("id")).repartition(7)
    res = {r.table_name: r for r in rc.table_checksums(a, b, ("a", "b")).collect()}
    assert res["a"].checksum == res["b"].checksum and res["a"].matches
    c = a.unionByName(a.limit(1))
    res = {r.table_name: r for r in rc.table_checksums(a, c, ("a", "c")).collect()}
    assert res["a"].checksum != res["c"].checksum and not res["a"].matches


def test_chunk_ledger_known_answer_and_order(spark):
    df = spark.createDataFrame([(i, f"user_{i}") for i in range(1, 101)], "id bigint, name string")
    ledger = rc.chunk_ledger(df, size=50).orderBy("chunk_no").collect()
    assert [(r.chunk_no, r.first_key, r.last_key, r.rows, r.running_rows) for r in ledger] == [
        (0, 1, 50, 50, 50), (1, 51, 100, 50, 100)]
    hashes = [hashlib.sha256(f"name:user_{i}".encode()).hexdigest() for i in range(1, 51)]
    assert ledger[0].checksum == hashlib.sha256("|".join(hashes).encode()).hexdigest()
    assert ledger[0].resume_after == 100


def test_running_total_matches_brute_force(spark):
    vals = [(i, (i * 7) % 5) for i in range(0, 3000, 3)]
    df = spark.createDataFrame(vals, "k bigint, v bigint")
    got = {r.k: r.run for r in rc.running_total(df, "k", "v", "run", block=16).collect()}
    acc, expected = 0, {}
    for k, v in vals:
        acc += v
        expected[k] = acc
    assert got == expected


def test_row_diff_statuses(spark):
    s = spark.createDataFrame([(1, "a", None), (2, "b", 1), (3, "c", 1), (4, "d", 1)], "id bigint, x string, y int")
    t = spark.createDataFrame([(1, "a", None), (2, "B", None), (3, "c", 1), (3, "c", 1), (5, "e", 1)],
                              "id bigint, x string, y int")
    got = {r.id: (r.status, list(r.changed_columns), r.source_rows, r.target_rows) for r in rc.row_diff(s, t).collect()}
    assert got == {2: ("changed", ["x", "y"], 1, 1), 3: ("duplicated", [], 1, 2), 4: ("missing", [], 1, 0),
                   5: ("extra", [], 0, 1)}


def test_null_distribution_and_orphans(spark):
    df = spark.createDataFrame([(1, ""), (2, None), (None, " ")], "k int, s string")
    nd = {r.column_name: (r.total_rows, r.non_null_rows, r.null_rows) for r in rc.null_distribution(df, "t").collect()}
    assert nd == {"k": (3, 2, 1), "s": (3, 2, 1)}
    parent = spark.createDataFrame([(1,)], "p int")
    assert rc.orphan_count(df, "k", parent, "p", "p").first().orphans == 1
