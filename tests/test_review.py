"""Reviews of experiments and of ctr against SQL and plain pandas."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from feedpulse.plans import review as p
from tests.oracle import assert_same


def test_ctr_change_matches_sql_and_adds_up(spark, sf001):
    found = p.ctr_change_breakdown(spark, sf001)
    assert_same(found, p.CTR_CHANGE_BREAKDOWN_SQL, sf001)
    sums = found.where("dimension in ('os', 'source', 'exp_group')").groupBy("week", "dimension").agg(F.sum(F.col("rate_effect") + F.col("mix_effect")).alias("s")).toPandas()
    assert sums.groupby("week").s.agg(np.ptp).max() < 1e-12


@pytest.fixture(scope="module")
def logs(sf001):
    tables = {n: pd.read_parquet(f"{sf001}/{n}.parquet") for n in ("feed_actions", "message_actions", "experiments")}
    for name in ("feed_actions", "message_actions"):
        tables[name]["day"] = tables[name].time.dt.normalize()
    return tables


def periods(row):
    start, end = pd.Timestamp(row.start_date), pd.Timestamp(row.end_date)
    return (start, end), (start - (end - start) - pd.Timedelta(days=1), start - pd.Timedelta(days=1))
