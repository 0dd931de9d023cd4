"""Views and marts over the trip star.

Views join the fact to dimensions on surrogate keys (inner, no current-row
filter; dates on ``pickup_date_key``).  Every dimension here is bounded (a
calendar, a few vendors, code lists, a fixed zone list), so it is broadcast
and the fact is aggregated where it lies: one partial aggregate per task,
then one shuffle of the already-reduced groups.  Windows without a
partition only ever run over those small aggregated results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierlake.functions import r2
from tierlake.plans.trips import refine, successful_feed
from tierlake.plans.warehouse import Warehouse, customer_history, open_warehouse
from tierlake.session import run_folder
from tierlake.tables import read_table

D2 = T.DecimalType(38, 2)
D9 = T.DecimalType(38, 9)


def _n() -> Column:
    return F.count("trip_key")


def _dec2(c: Column) -> Column:
    return F.round(c, 2).cast(D2)


def revenue_summary(fact: DataFrame, dim_date: DataFrame, dim_vendor: DataFrame) -> DataFrame:
    j = fact.join(F.broadcast(dim_date), fact["pickup_date_key"] == dim_date["date_key"]).join(
        F.broadcast(dim_vendor), "vendor_key")
    g = j.groupBy(dim_date["year"], dim_date["quarter"], dim_date["month"], dim_date["month_name"], "vendor_name").agg(
        _n().alias("total_trips"),
        F.sum("fare_amount").alias("gross_fare_revenue"),
        F.sum("tip_amount").alias("total_tips"),
        F.sum("tolls_amount").alias("total_tolls"),
        F.sum("total_amount").alias("net_total_revenue"),
        _dec2(F.avg("fare_amount")).alias("avg_fare_per_trip"),
        r2(F.avg("tip_percentage")).alias("avg_tip_percentage"),
    )
    return g.drop("month")


def daily_trip_summary(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    j = fact.join(F.broadcast(dim_date), fact["pickup_date_key"] == dim_date["date_key"])
    return j.groupBy("full_date", "day_name", "is_weekend").agg(
        _n().alias("trip_count"),
        F.sum("passenger_count").cast("bigint").alias("total_passengers"),
        r2(F.sum("trip_distance")).alias("total_distance_miles"),
        r2(F.avg("trip_duration_minutes")).alias("avg_duration_minutes"),
        F.sum("total_amount").alias("total_revenue"),
    ).withColumnRenamed("full_date", "trip_date").select(
        "trip_date", "day_name", "is_weekend", "trip_count", "total_passengers", "total_distance_miles",
        "avg_duration_minutes", "total_revenue")


def monthly_revenue_growth(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Monthly totals with the previous row's revenue; months without trips
    are skipped, so "prior" is the previous month that had trips."""
    j = fact.join(F.broadcast(dim_date), fact["pickup_date_key"] == dim_date["date_key"])
    g = j.groupBy("year", "month", "month_name").agg(
        _n().alias("monthly_trip_count"),
        F.sum("fare_amount").alias("monthly_fare_amount"),
        F.sum("total_amount").alias("monthly_total_revenue"),
    )
    # One row per month: a global window over this result is tiny.
    w = Window.orderBy("year", "month")
    prior = F.lag("monthly_total_revenue").over(w)
    narrow = T.DecimalType(30, 9)
    growth = F.try_divide(
        (F.col("monthly_total_revenue") - F.col("prior_month_revenue")).cast(narrow),
        F.when(F.col("prior_month_revenue") != 0, F.col("prior_month_revenue")).cast(narrow),
    ) * 100
    return g.withColumn("prior_month_revenue", prior).withColumn(
        "mom_growth_percentage", _dec2(growth)
    ).select("year", "month", "month_name", "monthly_trip_count", "monthly_fare_amount",
             "monthly_total_revenue", "prior_month_revenue", "mom_growth_percentage")


def vendor_performance(fact: DataFrame, dim_vendor: DataFrame) -> DataFrame:
    j = fact.join(F.broadcast(dim_vendor), "vendor_key")
    return j.groupBy("vendor_id", "vendor_name", "service_tier").agg(
        _n().alias("total_completed_trips"),
        r2(F.sum("trip_distance")).alias("total_fleet_miles"),
        F.sum("total_amount").alias("total_revenue_generated"),
        r2(F.avg("average_speed_mph")).alias("avg_fleet_speed_mph"),
        r2(F.avg("data_quality_score")).alias("avg_data_quality_score"),
    )


def _share(count_col: str) -> Column:
    # Applied to a handful of aggregated rows only.
    total = F.sum(count_col).over(Window.partitionBy())
    return _dec2(F.col(count_col).cast(D9) / total * 100)


def payment_analysis(fact: DataFrame, dim_payment: DataFrame) -> DataFrame:
    j = fact.join(F.broadcast(dim_payment), "payment_type_key")
    g = j.groupBy("payment_type_name", "is_electronic").agg(
        _n().alias("transaction_count"),
        F.sum("total_amount").alias("total_volume"),
        F.sum("tip_amount").alias("total_tips"),
        r2(F.avg("tip_percentage")).alias("average_tip_rate"),
    )
    return g.withColumn("payment_share_pct", _share("transaction_count"))


def peak_hour_analysis(fact: DataFrame) -> DataFrame:
    return fact.groupBy(
        F.hour("pickup_datetime").alias("hour_of_day"), "peak_hour_flag", "weekend_flag"
    ).agg(
        _n().alias("hourly_trips"),
        r2(F.avg("trip_duration_minutes")).alias("avg_duration"),
        r2(F.avg("average_speed_mph")).alias("avg_speed_mph"),
        F.sum("total_amount").alias("total_hourly_revenue"),
    )


def geographic_demand(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    pu = dim_location.select(F.col("location_key").alias("pickup_location_key"),
                             F.col("borough").alias("pickup_borough"), F.col("zone").alias("pickup_zone"))
    do = dim_location.select(F.col("location_key").alias("dropoff_location_key"),
                             F.col("borough").alias("dropoff_borough"), F.col("zone").alias("dropoff_zone"))
    j = fact.join(F.broadcast(pu), "pickup_location_key").join(F.broadcast(do), "dropoff_location_key")
    return j.groupBy("pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone").agg(
        _n().alias("route_trip_count"),
        r2(F.avg("trip_distance")).alias("avg_route_distance"),
        _dec2(F.avg("fare_amount")).alias("avg_route_fare"),
    )


def passenger_trends(fact: DataFrame) -> DataFrame:
    return fact.groupBy(F.coalesce(F.col("passenger_count"), F.lit(1)).cast("bigint").alias("passenger_count")).agg(
        _n().alias("trip_frequency"),
        r2(F.avg("trip_distance")).alias("avg_distance"),
        _dec2(F.avg("total_amount")).alias("avg_total_amount"),
        _dec2(F.avg("tip_amount")).alias("avg_tip_amount"),
    )


def executive_mart(fact: DataFrame) -> DataFrame:
    return fact.groupBy("trip_date", "vendor_key", "payment_type_key", "rate_code_key").agg(
        _n().alias("daily_trips"),
        F.sum("passenger_count").cast("bigint").alias("total_passengers"),
        F.sum("fare_amount").alias("total_fare"),
        F.sum("tip_amount").alias("total_tips"),
        F.sum("tolls_amount").alias("total_tolls"),
        F.sum("total_amount").alias("gross_revenue"),
    )


def geographic_mart(fact: DataFrame) -> DataFrame:
    return fact.groupBy("trip_date", "pickup_location_key", "dropoff_location_key").agg(
        _n().alias("total_trips"),
        F.sum("trip_distance").alias("total_distance"),
        F.sum("fare_amount").alias("total_fare_revenue"),
    )


#: Parts that a rider's trips are dealt over in the join with their versions.
RIDER_PARTS = 16


def rider_segment_revenue(silver: DataFrame, history: DataFrame) -> DataFrame:
    """Trips, riders, revenue and tips per month and customer segment.

    A trip counts under the segment that its rider had at pickup, whatever changed later;
    trips without a rider or version count as ``unknown``.  Rider versions don't overlap,
    so each trip meets one at most.  They are copied to every part, so that a rider
    with very many trips keeps several tasks busy."""
    trips = silver.withColumn("part", F.pmod(F.hash("tpep_pickup_datetime"), F.lit(RIDER_PARTS)))
    versions = history.select(
        F.col("NK_Customer_Number").alias("customer_id"), F.lower(F.trim("Customer_Segment")).alias("segment"),
        F.col("Effective_Start_Date").alias("since"), F.col("Effective_End_Date").alias("until"),
        F.explode(F.sequence(F.lit(0), F.lit(RIDER_PARTS - 1))).alias("part"))
    pickup = trips["tpep_pickup_datetime"]
    held = (trips["customer_id"] == versions["customer_id"]) & (trips["part"] == versions["part"]) & (
        pickup >= versions["since"]) & (versions["until"].isNull() | (pickup < versions["until"]))
    joined = trips.join(versions, held, "left").select(
        F.trunc(pickup, "month").alias("month"), F.coalesce("segment", F.lit("unknown")).alias("customer_segment"),
        trips["customer_id"], F.col("total_amount").cast(D9).alias("total"), F.col("tip_amount").cast(D9).alias("tip"))
    return joined.groupBy("month", "customer_segment").agg(
        F.count(F.lit(1)).alias("trips"), F.count_distinct("customer_id").alias("riders"),
        F.sum("total").alias("revenue"), F.sum("tip").alias("tips"))


MART_SORT = {
    "executive_mart": ["vendor_key"],
    "geographic_mart": ["pickup_location_key", "dropoff_location_key"],
}
MART_BUILDERS = {"executive_mart": executive_mart, "geographic_mart": geographic_mart}


def store_mart(mart: DataFrame, path: str, sort: list[str]) -> None:
    """Store a mart by ``trip_date``, sorted within files; replaces only the
    dates present."""
    (
        mart.repartition("trip_date").sortWithinPartitions("trip_date", *sort)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("trip_date").parquet(path)
    )


def executive_kpis(exec_mart: DataFrame) -> DataFrame:
    agg = exec_mart.agg(
        F.sum("gross_revenue").alias("total_revenue"),
        F.sum("daily_trips").cast("bigint").alias("total_trips"),
        F.sum("total_fare").alias("_fare"),
    )
    trips = F.col("total_trips")
    return agg.select(
        "total_revenue",
        F.coalesce(trips, F.lit(0)).cast("bigint").alias("total_trips"),
        F.when(trips > 0, _dec2(F.col("_fare").cast(T.DecimalType(30, 9)) / trips.cast(T.DecimalType(20, 0)))).alias("avg_fare"),
    )


def daily_fare_breakdown(fact: DataFrame) -> DataFrame:
    return fact.groupBy("trip_date").agg(
        F.sum("fare_amount").alias("fare_total"),
        F.sum("tip_amount").alias("tip_total"),
        F.sum("tolls_amount").alias("tolls_total"),
        F.sum("improvement_surcharge").alias("surcharge_total"),
        _n().alias("trips"),
        r2(F.avg("trip_distance")).alias("avg_distance"),
    )


def vendor_market_share(fact: DataFrame, dim_vendor: DataFrame) -> DataFrame:
    j = fact.join(F.broadcast(dim_vendor.select("vendor_key", "vendor_id")), "vendor_key")
    g = j.groupBy("vendor_id").agg(
        _n().alias("trips"),
        _dec2(F.avg("fare_amount")).alias("avg_fare"),
        F.sum("total_amount").alias("revenue"),
    )
    names = dim_vendor.filter("is_current").select("vendor_id", "vendor_name")
    return g.withColumn("trip_share_pct", _share("trips")).join(F.broadcast(names), "vendor_id", "left").select(
        "vendor_id", "vendor_name", "trips", "trip_share_pct", "avg_fare", "revenue")


def tip_on_fare(fact: DataFrame, dim_payment: DataFrame) -> DataFrame:
    j = fact.join(F.broadcast(dim_payment), "payment_type_key")
    pct = F.when(F.col("fare_amount") != 0, F.col("tip_amount").cast("double") / F.col("fare_amount").cast("double") * 100.0)
    return j.groupBy("payment_type_name").agg(_n().alias("trips"), r2(F.avg(pct)).alias("avg_tip_on_fare_pct"))


def demand_heatmap(fact: DataFrame) -> DataFrame:
    """Trips by pickup hour (rows) and day of week (columns, Sunday = 1)."""
    counted = fact.select(F.hour("pickup_datetime").alias("hour_of_day"), F.dayofweek("pickup_datetime").alias("dow"))
    return counted.groupBy("hour_of_day").agg(
        *[F.count_if(F.col("dow") == d).cast("bigint").alias(f"dow_{d}") for d in range(1, 8)]
    )


def zone_pickup_demand(geo_mart: DataFrame, dim_location: DataFrame) -> DataFrame:
    loc = dim_location.select(F.col("location_key").alias("pickup_location_key"), "borough", "zone")
    return geo_mart.join(F.broadcast(loc), "pickup_location_key").groupBy("pickup_location_key", "borough", "zone").agg(
        F.sum("total_trips").cast("bigint").alias("pickups"),
        F.sum("total_fare_revenue").alias("fare_revenue"),
    )


def publish_views(spark: SparkSession, wh: Warehouse) -> list[str]:
    """Register the eight analytic views over the stored star as temp views."""
    fact, d = wh.fact(spark), wh.dims
    views = {
        "vw_revenue_summary": revenue_summary(fact, d.date, d.vendor),
        "vw_daily_trip_summary": daily_trip_summary(fact, d.date),
        "vw_monthly_revenue": monthly_revenue_growth(fact, d.date),
        "vw_vendor_performance": vendor_performance(fact, d.vendor),
        "vw_payment_analysis": payment_analysis(fact, d.payment_type),
        "vw_peak_hour_analysis": peak_hour_analysis(fact),
        "vw_geographic_demand": geographic_demand(fact, d.location),
        "vw_passenger_trends": passenger_trends(fact),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


# --------------------------------------------------------------------------- jobs


def _star(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Warehouse]:
    wh = open_warehouse(spark, data_dir)
    return wh.fact(spark), wh


def revenue_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    fact, wh = _star(spark, data_dir)
    return revenue_summary(fact, wh.dims.date, wh.dims.vendor)


def daily_trip_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    fact, wh = _star(spark, data_dir)
    return daily_trip_summary(fact, wh.dims.date)


def monthly_revenue_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    fact, wh = _star(spark, data_dir)
    return monthly_revenue_growth(fact, wh.dims.date)


def vendor_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    fact, wh = _star(spark, data_dir)
    return vendor_performance(fact, wh.dims.vendor)


def payment_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    fact, wh = _star(spark, data_dir)
    return payment_analysis(fact, wh.dims.payment_type)


def peak_hour_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    fact, _ = _star(spark, data_dir)
    return peak_hour_analysis(fact)


def geographic_demand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    fact, wh = _star(spark, data_dir)
    return geographic_demand(fact, wh.dims.location)


def passenger_trends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    fact, _ = _star(spark, data_dir)
    return passenger_trends(fact)


def _stored_mart(spark: SparkSession, wh: Warehouse, name: str) -> DataFrame:
    path = run_folder(spark, name)
    store_mart(MART_BUILDERS[name](wh.fact(spark)), path, MART_SORT[name])
    mart = spark.read.parquet(path)
    cols = MART_BUILDERS[name](wh.fact(spark)).columns
    return mart.select(*cols)


def executive_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, wh = _star(spark, data_dir)
    return _stored_mart(spark, wh, "executive_mart")


def geographic_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, wh = _star(spark, data_dir)
    return _stored_mart(spark, wh, "geographic_mart")


def executive_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, wh = _star(spark, data_dir)
    return executive_kpis(_stored_mart(spark, wh, "executive_mart"))


def daily_fare_breakdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    fact, _ = _star(spark, data_dir)
    return daily_fare_breakdown(fact)


def vendor_market_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    fact, wh = _star(spark, data_dir)
    return vendor_market_share(fact, wh.dims.vendor)


def tip_on_fare_job(spark: SparkSession, data_dir: str) -> DataFrame:
    fact, wh = _star(spark, data_dir)
    return tip_on_fare(fact, wh.dims.payment_type)


def demand_heatmap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    fact, _ = _star(spark, data_dir)
    return demand_heatmap(fact)


def zone_pickup_demand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, wh = _star(spark, data_dir)
    return zone_pickup_demand(_stored_mart(spark, wh, "geographic_mart"), wh.dims.location)


def rider_segment_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    feed, manifests = read_table(spark, data_dir, "trip_feed"), read_table(spark, data_dir, "feed_manifests")
    return rider_segment_revenue(refine(successful_feed(feed, manifests)), customer_history(read_table(spark, data_dir, "rider_snapshots")))
