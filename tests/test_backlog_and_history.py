"""Payloads waiting for the cleaning job, and the rider dimension at a past time."""

import datetime as dt

from tierlake.plans import dimension_loads, warehouse
from tierlake.session import configure


def at(hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, 5, hour, minute)


def test_riders_as_of(spark, odd_dir):
    configure(spark)
    rows = [("1", "r", "gold", at(8)), ("2", "r", "silver", at(10)), ("3", "r", "basic", at(10)), ("4", "late", "gold", at(12))]
    riders = spark.createDataFrame(
        [(key, rider, "Ann", "Lee", None, segment, start) for key, rider, segment, start in rows],
        "SK_Customer_Id string, NK_Customer_Number string, First_Name string, Last_Name string, Email string, "
        "Customer_Segment string, Effective_Start_Date timestamp",
    )
    history = warehouse.customer_history(riders)
    known = lambda when: sorted(r.SK_Customer_Id for r in warehouse.customers_as_of(history, when).collect())
    assert known("2024-01-05 07:59:59") == []
    assert known("2024-01-05 09:59:59") == ["1"]
    assert known("2024-01-05 10:00:00") == ["3"]
    assert known("2025-01-01 00:00:00") == ["3", "4"]
    found = dimension_loads.rider_history_as_of(spark, odd_dir)
    assert found.count() == found.select("NK_Customer_Number").distinct().count()
