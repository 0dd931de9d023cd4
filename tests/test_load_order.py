"""The load order of a made-up catalog with a cycle and a missing parent."""

from tierlake.plans.load_order import migration_load_order


def test_load_order(spark):
    def column(table, name, at, parent=None, key="", index=None, kind="BASE TABLE", database="shop"):
        return (database, table, kind, name, at, f"int({at})", key, index, parent, "id" if parent else None)

    rows = [
        column("city", "id", 1, key="PRI", index="PRIMARY"),
        column("trip", "city_id", 3, "city", "MUL", "by_city"), column("trip", "id", 1, key="PRI", index="PRIMARY"),
        column("trip", "again", 2, "trip"), column("trip", "gone", 4, "nowhere"),
        column("a", "b_id", 2, "b"), column("b", "c_id", 2, "c"), column("c", "a_id", 2, "a"), column("c", "trip_id", 3, "trip"),
        column("leaf", "id", 1, "b"), column("seen", "id", 1, "leaf", kind="VIEW"), column("city", "id", 1, "trip", database="other"),
    ]
    catalog = spark.createDataFrame(
        rows, "database_name string, table_name string, table_type string, column_name string, ordinal_position int, column_type string, "
        "column_key string, index_name string, referenced_table string, referenced_column string")
    found = {(r.database_name, r.table_name): r for r in migration_load_order(catalog).collect()}
    assert {k[1]: (r.load_step, r.in_cycle) for k, r in found.items() if k[0] == "shop"} == {
        "city": (1, False), "trip": (2, False), "a": (3, True), "b": (3, True), "c": (3, True), "leaf": (4, False)}
    trip = found["shop", "trip"]
    assert (trip.primary_key, trip.indexes, trip.missing_parents) == (["id"], ["PRIMARY", "by_city"], ["nowhere"])
    assert [tuple(k) for k in trip.foreign_keys] == [
        ("again", "int(2)", "trip", "id", "int(1)"), ("city_id", "int(3)", "city", "id", "int(1)"), ("gone", "int(4)", "nowhere", "id", None)]
    assert found["other", "city"].missing_parents == ["trip"] and found["other", "city"].load_step == 1
    assert found["shop", "leaf"].indexes == [] == found["shop", "leaf"].primary_key
