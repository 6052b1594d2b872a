"""Plain-SQL statements of what the exact jobs return, for DuckDB over the raw tables.

They restate each job's definition the simple way (global windows,
``count(DISTINCT ...)``, one statement) so that tests can compare the
distributed plans with an independent formulation.  Views are named after
the raw tables (``shop_events``, ``item_properties_a`` ...).
"""

from __future__ import annotations

#: the clean event rows: known visitor and item, a time, ``ts`` from epoch milliseconds
CLEAN_EVENTS_CTE = """
clean AS (
  SELECT epoch_ms("timestamp") AS ts, visitorid, event, itemid, transactionid,
         CAST(epoch_ms("timestamp") AS DATE) AS event_date
  FROM shop_events
  WHERE visitorid > 0 AND itemid > 0 AND "timestamp" IS NOT NULL
)"""

#: default windows 60/7/30 at the latest time minus 30 days, and the cohort labels there
LABELS_CTE = CLEAN_EVENTS_CTE + """,
win AS (
  SELECT snap AS snapshot, snap - INTERVAL 67 DAY AS obs_start, snap - INTERVAL 7 DAY AS obs_end,
         snap AS chk_start, snap + INTERVAL 30 DAY AS chk_end
  FROM (SELECT max(ts) - INTERVAL 30 DAY AS snap FROM clean) WHERE snap IS NOT NULL
),
labels AS (
  SELECT visitorid, n_obs, n_chk, CAST(CASE WHEN n_chk = 0 THEN 1 ELSE 0 END AS INTEGER) AS churned,
         obs_start, obs_end, chk_start, chk_end
  FROM (
    SELECT c.visitorid,
           count(*) FILTER (WHERE c.ts >= w.obs_start AND c.ts < w.obs_end) AS n_obs,
           count(*) FILTER (WHERE c.ts >= w.chk_start AND c.ts < w.chk_end) AS n_chk,
           w.obs_start, w.obs_end, w.chk_start, w.chk_end
    FROM clean c CROSS JOIN win w
    WHERE c.event = 'transaction'
    GROUP BY c.visitorid, w.obs_start, w.obs_end, w.chk_start, w.chk_end
  ) WHERE n_obs >= 1
),
obs AS (
  SELECT c.ts, c.visitorid, c.event, c.itemid, c.transactionid, l.obs_start, l.obs_end
  FROM clean c JOIN labels l ON c.visitorid = l.visitorid AND c.ts >= l.obs_start AND c.ts < l.obs_end
)"""

#: the 28 features of every cohort customer, missing values filled
FEATURES_CTE = LABELS_CTE + """,
flagged AS (
  SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY visitorid ORDER BY ts) IS NULL
                   OR ts > lag(ts) OVER (PARTITION BY visitorid ORDER BY ts) + INTERVAL 30 MINUTE
            THEN 1 ELSE 0 END AS new_sess
  FROM obs
),
per_item AS (SELECT visitorid, itemid, count(*) AS n FROM obs GROUP BY visitorid, itemid),
agg AS (
  SELECT visitorid,
    max(ts) FILTER (WHERE event = 'view') AS lv,
    max(ts) FILTER (WHERE event = 'addtocart') AS lc,
    max(ts) FILTER (WHERE event = 'transaction') AS lp,
    max(ts) AS la,
    count(*) FILTER (WHERE event = 'view') AS view_count,
    count(*) FILTER (WHERE event = 'addtocart') AS addtocart_count,
    count(*) FILTER (WHERE event = 'transaction') AS transaction_count,
    count(*) AS total_events,
    count(DISTINCT itemid) FILTER (WHERE event = 'view') AS uniq_view,
    count(DISTINCT itemid) FILTER (WHERE event = 'addtocart') AS uniq_addtocart,
    count(DISTINCT itemid) FILTER (WHERE event = 'transaction') AS uniq_transaction,
    count(DISTINCT CAST(ts AS DATE)) AS active_days,
    sum(new_sess) AS session_count,
    count(DISTINCT transactionid) FILTER (WHERE event = 'transaction') AS txn_count,
    count(itemid) FILTER (WHERE event = 'transaction') AS total_items,
    count(*) FILTER (WHERE ts < obs_start + INTERVAL 30 DAY) AS a1,
    count(*) FILTER (WHERE ts >= obs_start + INTERVAL 30 DAY) AS a2,
    count(*) FILTER (WHERE ts < obs_start + INTERVAL 30 DAY AND event = 'transaction') AS p1,
    count(*) FILTER (WHERE ts >= obs_start + INTERVAL 30 DAY AND event = 'transaction') AS p2,
    count(DISTINCT itemid) AS uniq_items
  FROM flagged GROUP BY visitorid
),
raw AS (
  SELECT l.visitorid, l.churned,
    CAST(floor((epoch_ms(l.obs_end) - epoch_ms(a.lv)) / 86400000.0) AS BIGINT) AS days_view,
    CAST(floor((epoch_ms(l.obs_end) - epoch_ms(a.lc)) / 86400000.0) AS BIGINT) AS days_since_cart,
    CAST(floor((epoch_ms(l.obs_end) - epoch_ms(a.lp)) / 86400000.0) AS BIGINT) AS days_since_purchase,
    CAST(floor((epoch_ms(l.obs_end) - epoch_ms(a.la)) / 86400000.0) AS BIGINT) AS days_since_any,
    a.*, f.fav_item_visits
  FROM labels l LEFT JOIN agg a ON a.visitorid = l.visitorid
  LEFT JOIN (SELECT visitorid, max(n) AS fav_item_visits FROM per_item GROUP BY visitorid) f
    ON f.visitorid = l.visitorid
),
features AS (
  SELECT r.visitorid, r.churned,
    coalesce(days_view, (SELECT max(days_view) FROM raw), 999) AS days_view,
    coalesce(days_since_cart, (SELECT max(days_since_cart) FROM raw), 999) AS days_since_cart,
    coalesce(days_since_purchase, (SELECT max(days_since_purchase) FROM raw), 999) AS days_since_purchase,
    coalesce(days_since_any, (SELECT max(days_since_any) FROM raw), 999) AS days_since_any,
    coalesce(view_count, 0) AS view_count, coalesce(addtocart_count, 0) AS addtocart_count,
    coalesce(transaction_count, 0) AS transaction_count, coalesce(total_events, 0) AS total_events,
    coalesce(uniq_view, 0) AS uniq_view, coalesce(uniq_addtocart, 0) AS uniq_addtocart,
    coalesce(uniq_transaction, 0) AS uniq_transaction, coalesce(active_days, 0) AS active_days,
    coalesce(session_count, 0) AS session_count,
    coalesce(CAST(total_events AS DOUBLE) / session_count, 0) AS avg_evts_per_sess,
    coalesce(txn_count, 0) AS txn_count, coalesce(total_items, 0) AS total_items,
    CASE WHEN coalesce(txn_count, 0) > 0 THEN CAST(total_items AS DOUBLE) / txn_count ELSE 0.0 END
      AS avg_items_per_txn,
    coalesce(least(greatest(CASE WHEN view_count > 0 THEN CAST(addtocart_count AS DOUBLE) / view_count
      ELSE 0.0 END, 0.0), 1.0), 0.0) AS v2c_rate,
    coalesce(least(greatest(CASE WHEN addtocart_count > 0 THEN CAST(transaction_count AS DOUBLE)
      / addtocart_count ELSE 0.0 END, 0.0), 1.0), 0.0) AS c2p_rate,
    coalesce(least(greatest(CASE WHEN view_count > 0 THEN CAST(transaction_count AS DOUBLE) / view_count
      ELSE 0.0 END, 0.0), 1.0), 0.0) AS v2p_rate,
    coalesce(least(greatest(CASE WHEN addtocart_count > 0 THEN 1.0 - CAST(transaction_count AS DOUBLE)
      / addtocart_count ELSE 1.0 END, 0.0), 1.0), 0.0) AS cart_abandon,
    coalesce(least(greatest((CAST(a2 AS DOUBLE) - a1) / (CAST(a1 AS DOUBLE) + 1e-6), -10.0), 10.0), 0.0)
      AS activity_trend,
    coalesce(least(greatest((CAST(p2 AS DOUBLE) - p1) / (CAST(p1 AS DOUBLE) + 1e-6), -10.0), 10.0), 0.0)
      AS purchase_trend,
    coalesce(CAST((CAST(a2 AS DOUBLE) - a1) / (CAST(a1 AS DOUBLE) + 1e-6) < -0.2 AS INTEGER), 0)
      AS is_declining,
    coalesce(uniq_items, 0) AS uniq_items,
    coalesce(CAST(uniq_items AS DOUBLE) / total_events, 0) AS diversity_ratio,
    coalesce(fav_item_visits, 0) AS fav_item_visits,
    coalesce(1.0 - CAST(uniq_items AS DOUBLE) / total_events, 0) AS repeat_rate
  FROM raw r
)"""

EVENT_INGEST = "WITH" + CLEAN_EVENTS_CTE + "\nSELECT * FROM clean"

EVENT_TYPE_COUNTS = "WITH" + CLEAN_EVENTS_CTE + "\nSELECT event, count(*) AS n_rows FROM clean GROUP BY event"

DATASET_SUMMARY = "WITH" + CLEAN_EVENTS_CTE + """
SELECT count(*) AS n_events, count(DISTINCT visitorid) AS n_visitors, count(DISTINCT itemid) AS n_items,
       min(ts) AS first_ts, max(ts) AS last_ts,
       CAST(floor((epoch_ms(max(ts)) - epoch_ms(min(ts))) / 86400000.0) AS BIGINT) AS span_days,
       count(*) FILTER (WHERE event = 'transaction') AS n_purchase_rows,
       count(DISTINCT transactionid) AS n_transactions
FROM clean"""

WINDOW_BOUNDS = "WITH" + LABELS_CTE + "\nSELECT snapshot, obs_start, obs_end, chk_start, chk_end FROM win"

CHURN_LABELS = "WITH" + LABELS_CTE + "\nSELECT * FROM labels"

COHORT_CHURN_RATE = "WITH" + LABELS_CTE + """
SELECT count(*) AS n_customers, coalesce(sum(churned), 0) AS n_churned,
       CASE WHEN count(*) > 0 THEN sum(churned) / count(*) END AS churn_rate
FROM labels"""

#: labels of one snapshot table ``snaps(tag, snapshot)`` with default window lengths
_LABELS_AT = """
bounds AS (
  SELECT tag, snapshot, snapshot - INTERVAL 67 DAY AS obs_start, snapshot - INTERVAL 7 DAY AS obs_end,
         snapshot AS chk_start, snapshot + INTERVAL 30 DAY AS chk_end FROM snaps
),
multi AS (
  SELECT b.tag, c.visitorid,
         count(*) FILTER (WHERE c.ts >= b.obs_start AND c.ts < b.obs_end) AS n_obs,
         count(*) FILTER (WHERE c.ts >= b.chk_start AND c.ts < b.chk_end) AS n_chk,
         b.snapshot, b.obs_start, b.obs_end, b.chk_start, b.chk_end
  FROM clean c CROSS JOIN bounds b WHERE c.event = 'transaction'
  GROUP BY b.tag, c.visitorid, b.snapshot, b.obs_start, b.obs_end, b.chk_start, b.chk_end
)"""

TEMPORAL_SPLITS = "WITH" + CLEAN_EVENTS_CTE + """,
span AS (
  SELECT max(ts) AS last_ts,
         CAST(floor((epoch_ms(max(ts)) - epoch_ms(min(ts))) / 86400000.0) AS BIGINT) - 97 AS usable
  FROM clean
),
s AS (
  SELECT last_ts - INTERVAL 30 DAY AS test_snap,
         CAST(floor(usable * 0.2) AS BIGINT) AS test_days, CAST(floor(usable * 0.1) AS BIGINT) AS val_days
  FROM span
),
snaps AS (
  SELECT 'test' AS tag, date_trunc('day', test_snap) AS snapshot FROM s
  UNION ALL SELECT 'val', date_trunc('day', test_snap - to_days(CAST(test_days AS INTEGER))) FROM s
  UNION ALL SELECT 'train', date_trunc('day', test_snap - to_days(CAST(test_days + val_days AS INTEGER))) FROM s
),""" + _LABELS_AT + """
SELECT tag AS split, visitorid, n_obs, n_chk, CAST(CASE WHEN n_chk = 0 THEN 1 ELSE 0 END AS INTEGER) AS churned,
       obs_start, obs_end, chk_start, chk_end
FROM multi WHERE n_obs >= 1"""

ROLLING_CHURN_LABELS = "WITH" + CLEAN_EVENTS_CTE + """,
r AS (
  SELECT CASE WHEN date_trunc('day', min(ts)) = min(ts) THEN min(ts)
              ELSE date_trunc('day', min(ts)) + INTERVAL 1 DAY END AS m0, max(ts) AS last_ts
  FROM clean
),
snaps AS (
  SELECT CAST(k AS VARCHAR) AS tag, m0 + INTERVAL 67 DAY + to_days(CAST(7 * k AS INTEGER)) AS snapshot
  FROM r, range(0, 1000) AS t(k)
  WHERE m0 + INTERVAL 97 DAY + to_days(CAST(7 * k AS INTEGER)) <= last_ts
),""" + _LABELS_AT + """
SELECT snapshot, visitorid, n_obs, n_chk, CAST(CASE WHEN n_chk = 0 THEN 1 ELSE 0 END AS INTEGER) AS churned
FROM multi WHERE n_obs >= 1"""

OBSERVATION_EVENTS = "WITH" + LABELS_CTE + "\nSELECT ts, visitorid, event, itemid, transactionid FROM obs"

SESSIONIZE = "WITH" + LABELS_CTE + """,
f AS (
  SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY visitorid ORDER BY ts) IS NULL
                   OR ts > lag(ts) OVER (PARTITION BY visitorid ORDER BY ts) + INTERVAL 30 MINUTE
            THEN 1 ELSE 0 END AS new_sess
  FROM obs
)
SELECT ts, visitorid, event, itemid, transactionid,
       CAST(sum(new_sess) OVER (PARTITION BY visitorid ORDER BY ts
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS sess_id
FROM f"""

SESSION_FEATURES = "WITH" + FEATURES_CTE + """
SELECT visitorid, session_count, avg_evts_per_sess FROM features"""

FEATURE_COLUMNS_SQL = """visitorid, churned, days_view, days_since_cart, days_since_purchase, days_since_any,
  view_count, addtocart_count, transaction_count, total_events, uniq_view, uniq_addtocart, uniq_transaction,
  active_days, session_count, avg_evts_per_sess, txn_count, total_items, avg_items_per_txn, v2c_rate,
  c2p_rate, v2p_rate, cart_abandon, activity_trend, purchase_trend, is_declining, uniq_items,
  diversity_ratio, fav_item_visits, repeat_rate"""

FEATURE_BUILD = "WITH" + FEATURES_CTE + "\nSELECT " + FEATURE_COLUMNS_SQL + " FROM features"


def _feature_subset(cols: str) -> str:
    return "WITH" + FEATURES_CTE + f"\nSELECT visitorid, {cols} FROM features"


RECENCY_FEATURES = _feature_subset("days_view, days_since_cart, days_since_purchase, days_since_any")
EVENT_COUNT_FEATURES = _feature_subset("view_count, addtocart_count, transaction_count, total_events")
DISTINCT_ITEM_FEATURES = _feature_subset("uniq_view, uniq_addtocart, uniq_transaction")
ACTIVE_DAYS = _feature_subset("active_days")
MONETARY_FEATURES = _feature_subset("txn_count, total_items, avg_items_per_txn")
FUNNEL_FEATURES = _feature_subset("v2c_rate, c2p_rate, v2p_rate, cart_abandon")
TREND_FEATURES = _feature_subset("activity_trend, purchase_trend, is_declining")
DIVERSITY_FEATURES = _feature_subset("uniq_items, diversity_ratio, fav_item_visits, repeat_rate")

_ALL_PROPS = """
props AS (SELECT * FROM item_properties_a UNION ALL SELECT * FROM item_properties_b)"""

READ_ITEM_PROPERTIES = "WITH" + _ALL_PROPS + """
SELECT epoch_ms("timestamp") AS ts, itemid, property, value FROM props"""

_LATEST = """
SELECT itemid, property, value, epoch_ms("timestamp") AS updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY itemid, property
                               ORDER BY "timestamp" DESC, value DESC NULLS LAST) AS rn
  FROM props {where}
) WHERE rn = 1"""

LATEST_ITEM_PROPERTIES = "WITH" + _ALL_PROPS + _LATEST.format(where="")

#: facts as they stood at 2025-07-01 00:00:00
ITEM_FACTS_AS_OF = "WITH" + _ALL_PROPS + _LATEST.format(
    where="WHERE \"timestamp\" <= epoch_ms(TIMESTAMP '2025-07-01 00:00:00')"
)

CATEGORY_TREE_LOAD = "SELECT categoryid, parentid FROM category_tree"

#: RFM scores of the default features: bins of ranks (ties by visitorid), recency reversed
RFM_SCORES_CTE = FEATURES_CTE + """,
rk AS (
  SELECT visitorid,
         row_number() OVER (ORDER BY days_since_purchase, visitorid) AS rr,
         row_number() OVER (ORDER BY transaction_count, visitorid) AS rf,
         row_number() OVER (ORDER BY total_items, visitorid) AS rm,
         count(*) OVER () AS n
  FROM features
),
rfm AS (
  SELECT visitorid,
         CAST(6 - CASE WHEN n <= 1 THEN 1 ELSE greatest(1, ((rr - 1) * 5 + n - 2) // (n - 1)) END AS INTEGER) AS R,
         CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, ((rf - 1) * 5 + n - 2) // (n - 1)) END AS INTEGER) AS F,
         CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, ((rm - 1) * 5 + n - 2) // (n - 1)) END AS INTEGER) AS M
  FROM rk
),
seg AS (
  SELECT visitorid, R, F, M, CAST(R + F + M AS INTEGER) AS RFM,
         CAST(R AS VARCHAR) || CAST(F AS VARCHAR) || CAST(M AS VARCHAR) AS RFM_str,
         CASE
           WHEN R BETWEEN 4 AND 5 AND F BETWEEN 4 AND 5 AND M BETWEEN 4 AND 5 THEN 'Champions'
           WHEN R BETWEEN 3 AND 5 AND F BETWEEN 3 AND 5 AND M BETWEEN 3 AND 5 THEN 'Loyal'
           WHEN R BETWEEN 4 AND 5 AND F BETWEEN 2 AND 4 AND M BETWEEN 2 AND 4 THEN 'PotentialLoyalist'
           WHEN R BETWEEN 4 AND 5 AND F BETWEEN 1 AND 2 AND M BETWEEN 1 AND 2 THEN 'Recent'
           WHEN R BETWEEN 3 AND 4 AND F BETWEEN 1 AND 2 AND M BETWEEN 1 AND 2 THEN 'Promising'
           WHEN R BETWEEN 2 AND 3 AND F BETWEEN 2 AND 3 AND M BETWEEN 2 AND 3 THEN 'NeedsAttn'
           WHEN R BETWEEN 2 AND 3 AND F BETWEEN 1 AND 2 AND M BETWEEN 1 AND 2 THEN 'AboutToSleep'
           WHEN R BETWEEN 1 AND 2 AND F BETWEEN 3 AND 5 AND M BETWEEN 3 AND 5 THEN 'AtRisk'
           WHEN R BETWEEN 1 AND 2 AND F BETWEEN 4 AND 5 AND M BETWEEN 4 AND 5 THEN 'CantLose'
           WHEN R BETWEEN 1 AND 2 AND F BETWEEN 1 AND 2 AND M BETWEEN 1 AND 2 THEN 'Hibernating'
           WHEN R >= 3 THEN 'NeedsAttn' ELSE 'Hibernating' END AS segment
  FROM rfm
)"""

RFM_SCORES = "WITH" + RFM_SCORES_CTE + "\nSELECT visitorid, R, F, M, RFM, RFM_str FROM seg"
RFM_SEGMENTS = "WITH" + RFM_SCORES_CTE + "\nSELECT visitorid, R, F, M, RFM, RFM_str, segment FROM seg"
SEGMENT_CHURN_RATES = "WITH" + RFM_SCORES_CTE + """
SELECT s.segment, count(*) AS n_customers, count(*) FILTER (WHERE l.churned = 1) AS n_churned,
       CAST(count(*) FILTER (WHERE l.churned = 1) AS DOUBLE) / count(*) AS churn_rate
FROM seg s JOIN labels l ON s.visitorid = l.visitorid GROUP BY s.segment"""
