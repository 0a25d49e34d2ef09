"""Product metric jobs agree with their SQL statements on sf0.01."""

import pytest

from feedpulse.plans import product as p
from tests.oracle import assert_same

CASES = [
    (p.daily_feed_kpis, p.DAILY_FEED_KPIS_SQL),
    (p.daily_message_kpis, p.DAILY_MESSAGE_KPIS_SQL),
    (p.cross_product_dau, p.CROSS_PRODUCT_DAU_SQL),
    (p.feed_dau_by_source, p.FEED_DAU_BY_SOURCE_SQL),
    (p.messenger_dau_by_source, p.MESSENGER_DAU_BY_SOURCE_SQL),
    (p.daily_active_users_series, p.DAILY_ACTIVE_USERS_SERIES_SQL),
    (p.daily_active_posts, p.DAILY_ACTIVE_POSTS_SQL),
    (p.daily_action_counts, p.DAILY_ACTION_COUNTS_SQL),
    (p.daily_mean_post_ctr, p.DAILY_MEAN_POST_CTR_SQL),
    (p.user_day_feed, p.USER_DAY_FEED_SQL),
    (p.user_day_messages, p.USER_DAY_MESSAGES_SQL),
    (p.user_day_messages_compat, p.USER_DAY_MESSAGES_COMPAT_SQL),
    (p.segment_daily_kpis, p.SEGMENT_DAILY_KPIS_SQL),
    (p.product_overlap, p.PRODUCT_OVERLAP_SQL),
    (p.top_posts, p.TOP_POSTS_SQL),
    (p.campaign_top_posts, p.CAMPAIGN_TOP_POSTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)
