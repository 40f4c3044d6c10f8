"""Independent DuckDB formulations of the real-time tables, used as test oracles.

Tables whose values are exact JSON text (the cleaned and routed change maps,
the dimension store) are not restated here: DuckDB's JSON functions re-print
numbers just as Spark's do. Their tests compare the stream with the batch
closed form instead.
"""

from __future__ import annotations

from shopflow.plans.duckdb_sql import CHANGES, D, blank, d, dump, local_day, money, num, order_lines

CURRENT_RULES = """
WITH p AS (SELECT rule_kind, change_seq, json_extract_string(payload, '$.op') AS op, payload FROM rule_changes),
ev AS (
  SELECT rule_kind, json_extract_string(payload, '$.before.sink_table') AS sink_table, change_seq * 2 AS o,
         false AS present, NULL AS rule FROM p WHERE op IN ('u', 'd')
  UNION ALL
  SELECT rule_kind, json_extract_string(payload, '$.after.sink_table'), change_seq * 2 + 1, true,
         json_extract(payload, '$.after') FROM p WHERE op IN ('r', 'c', 'u'))
SELECT rule_kind, sink_table, json_extract_string(rule, '$.source_table') AS source_table,
       json_extract_string(rule, '$.source_type') AS source_type,
       json_extract_string(rule, '$.sink_family') AS sink_family,
       json_extract_string(rule, '$.sink_columns') AS sink_columns,
       json_extract_string(rule, '$.sink_row_key') AS sink_row_key
FROM (SELECT * FROM ev WHERE sink_table IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY rule_kind, sink_table ORDER BY o DESC) = 1)
WHERE present"""

COMPACT_KEYED_CHANGELOG = f"""WITH {CHANGES},
last AS (
  SELECT * FROM changes
  WHERE tbl = 'cart_info' AND type IN ('insert', 'update', 'delete', 'bootstrap-insert') AND {d('id')} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {d('id')} ORDER BY ts DESC, msg_offset DESC) = 1)
SELECT {d('id')} AS id, {d('user_id')} AS user_id, {d('sku_id')} AS sku_id, {money('cart_price')} AS cart_price,
       {num('sku_num')} AS sku_num, {d('is_checked')} AS is_checked, {d('is_ordered')} AS is_ordered,
       {d('order_time')} AS order_time, {d('create_time')} AS create_time, {d('operate_time')} AS operate_time,
       ts AS last_ts
FROM last WHERE type <> 'delete'"""

_OLD = "json_extract_string(payload, '$.old.sku_num')"
CART_ROWS = f"""
cart_rows AS (
  SELECT msg_offset, {d('id')} AS id, {d('user_id')} AS user_id, {d('sku_id')} AS sku_id,
         {money('cart_price')} AS cart_price,
         CASE WHEN type = 'insert' THEN {num('sku_num')}
              ELSE CAST({d('sku_num')} AS BIGINT) - CAST({_OLD} AS BIGINT) END AS sku_num,
         {d('img_url')} AS img_url, {d('sku_name')} AS sku_name, {d('is_checked')} AS is_checked,
         {d('create_time')} AS create_time, {d('operate_time')} AS operate_time, {d('is_ordered')} AS is_ordered,
         {d('order_time')} AS order_time, ts
  FROM changes
  WHERE tbl = 'cart_info' AND (type = 'insert' OR (
    type = 'update' AND json_exists(payload, '$.old.sku_num')
    AND regexp_full_match(coalesce({d('sku_num')}, ''), '-?[0-9]+')
    AND regexp_full_match(coalesce({_OLD}, ''), '-?[0-9]+')
    AND CAST({d('sku_num')} AS BIGINT) > CAST({_OLD} AS BIGINT))))"""

CART_ADD_STREAM = f"WITH {CHANGES}, {CART_ROWS} SELECT * FROM cart_rows"

FIRST_OF_DAY_FLAGS = f"""WITH {CHANGES}, {CART_ROWS}
SELECT msg_offset, user_id, ts,
       CAST(CASE WHEN row_number() OVER (PARTITION BY user_id, {local_day('ts')} ORDER BY ts, msg_offset) = 1
                 THEN 1 ELSE 0 END AS INTEGER) AS is_first
FROM cart_rows WHERE user_id IS NOT NULL"""

CART_ADD_WINDOW = f"""WITH {CHANGES}, {CART_ROWS},
flags AS (SELECT ts, row_number() OVER (PARTITION BY user_id, {local_day('ts')} ORDER BY ts, msg_offset) AS rn
          FROM cart_rows WHERE user_id IS NOT NULL),
w AS (SELECT (ts // 10) * 10 AS s, count(*) AS cart_add_uu_ct FROM flags WHERE rn = 1 GROUP BY 1)
SELECT strftime(make_timestamp(s * 1000000) + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS stt,
       strftime(make_timestamp((s + 10) * 1000000) + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS edt,
       strftime(make_timestamp(s * 1000000) + INTERVAL 8 HOUR, '%Y-%m-%d') AS cur_date, cart_add_uu_ct FROM w"""

COMMENT_FACT_STREAM = f"""WITH {CHANGES}, {dump('base_dic', D, 'dic')}
SELECT {d('id')} AS id, {d('user_id')} AS user_id, {d('sku_id')} AS sku_id, {d('order_id')} AS order_id,
       {d('appraise')} AS appraise, dic.dic_name AS appraise_name, {d('comment_txt')} AS comment_txt,
       {d('create_time')} AS create_time, ts
FROM changes JOIN dic ON {d('appraise')} = dic.dic_code WHERE tbl = 'comment_info' AND type = 'insert'"""

LINE_ROWS = f"""
sl AS (
  SELECT msg_offset, ts, {d('id')} AS id, {d('order_id')} AS order_id, {d('sku_id')} AS sku_id,
         {d('sku_name')} AS sku_name, {money('order_price')} AS order_price, {num('sku_num')} AS sku_num,
         {d('create_time')} AS create_time, {money('split_total_amount')} AS split_total_amount,
         {money('split_activity_amount')} AS split_activity_amount,
         {money('split_coupon_amount')} AS split_coupon_amount
  FROM changes WHERE tbl = 'order_detail' AND type = 'insert'),
sh AS (SELECT ts, {d('id')} AS order_id, {d('user_id')} AS user_id, {d('province_id')} AS province_id
       FROM changes WHERE tbl = 'order_info' AND type = 'insert'),
sa AS (SELECT ts, {d('order_detail_id')} AS id, {d('activity_id')} AS activity_id,
              {d('activity_rule_id')} AS activity_rule_id
       FROM changes WHERE tbl = 'order_detail_activity' AND type = 'insert'),
sc AS (SELECT ts, {d('order_detail_id')} AS id, {d('coupon_id')} AS coupon_id
       FROM changes WHERE tbl = 'order_detail_coupon' AND type = 'insert'),
line_rows AS (
  SELECT sl.id, sl.order_id, sl.sku_id, sl.sku_name, sl.order_price, sl.sku_num, sl.create_time,
         sl.split_total_amount, sl.split_activity_amount, sl.split_coupon_amount, sh.user_id, sh.province_id,
         sa.activity_id, sa.activity_rule_id, sc.coupon_id, sl.ts, sl.msg_offset
  FROM sl JOIN sh ON sl.order_id = sh.order_id AND sh.ts BETWEEN sl.ts - 5 AND sl.ts + 5
  LEFT JOIN sa ON sl.id = sa.id AND sa.ts BETWEEN sl.ts - 5 AND sl.ts + 5
  LEFT JOIN sc ON sl.id = sc.id AND sc.ts BETWEEN sl.ts - 5 AND sl.ts + 5)"""

LATEST_LINES = """SELECT * EXCLUDE (msg_offset) FROM line_rows
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, msg_offset DESC) = 1"""

ORDER_DETAIL_STREAM = f"""WITH {CHANGES}, {LINE_ROWS}
{LATEST_LINES}"""

PAYMENT_SUCCESS_STREAM = f"""WITH {CHANGES}, {LINE_ROWS}, {dump('base_dic', D, 'dic')},
latest_lines AS ({LATEST_LINES}),
pays AS (
  SELECT {d('order_id')} AS order_id, {d('payment_type')} AS payment_type_code, {d('callback_time')} AS callback_time,
         ts AS p_ts
  FROM changes WHERE tbl = 'payment_info' AND type = 'update' AND json_exists(payload, '$.old.payment_status')
    AND {d('payment_status')} = '1602')
SELECT l.id AS order_detail_id, l.order_id, l.user_id, l.sku_id, l.sku_name, l.province_id, l.activity_id,
       l.activity_rule_id, l.coupon_id, p.payment_type_code, dic.dic_name AS payment_type_name, p.callback_time,
       l.sku_num, CAST(l.sku_num * l.order_price AS DECIMAL(16,2)) AS split_original_amount,
       coalesce(l.split_activity_amount, 0)::DECIMAL(16,2) AS split_activity_amount,
       coalesce(l.split_coupon_amount, 0)::DECIMAL(16,2) AS split_coupon_amount,
       coalesce(l.split_total_amount, 0)::DECIMAL(16,2) AS split_payment_amount, p.p_ts AS ts
FROM pays p JOIN latest_lines l ON l.order_id = p.order_id AND l.ts BETWEEN p.p_ts - 900 AND p.p_ts + 5
LEFT JOIN dic ON p.payment_type_code = dic.dic_code"""

RAW_LINE_DELTAS = f"""
raw_lines AS (
  SELECT msg_offset, CAST(json_extract(payload, '$.ts') AS BIGINT) AS ts, {d('id')} AS id,
         CAST({num('sku_num')} * {money('order_price')} AS DECIMAL(16,2)) AS o,
         coalesce({money('split_activity_amount')}, 0) AS a, coalesce({money('split_coupon_amount')}, 0) AS c,
         coalesce({money('split_total_amount')}, 0) AS t
  FROM db_topic
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND json_extract_string(payload, '$.database') = 'shopdb' AND json_type(payload, '$.ts') IN ('UBIGINT', 'BIGINT')
    AND json_extract_string(payload, '$.table') = 'order_detail' AND json_extract_string(payload, '$.type') = 'insert'),
prev AS (
  SELECT *, lag(ts) OVER w AS pts, lag(o) OVER w AS po, lag(a) OVER w AS pa, lag(c) OVER w AS pc, lag(t) OVER w AS pt
  FROM raw_lines WINDOW w AS (PARTITION BY id ORDER BY msg_offset)),
deltas AS (
  SELECT msg_offset, id, ts,
         CAST(coalesce(o, 0) - CASE WHEN pts >= ts - 30 THEN coalesce(po, 0) ELSE 0 END AS DECIMAL(16,2)) AS original_delta,
         CAST(a - CASE WHEN pts >= ts - 30 THEN pa ELSE 0 END AS DECIMAL(16,2)) AS activity_delta,
         CAST(c - CASE WHEN pts >= ts - 30 THEN pc ELSE 0 END AS DECIMAL(16,2)) AS coupon_delta,
         CAST(t - CASE WHEN pts >= ts - 30 THEN pt ELSE 0 END AS DECIMAL(16,2)) AS total_delta
  FROM prev)"""

REVISION_DELTAS = f"WITH {RAW_LINE_DELTAS} SELECT * FROM deltas"


def _labels(s: str) -> str:
    return (f"strftime(make_timestamp({s} * 1000000) + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS stt, "
            f"strftime(make_timestamp(({s} + 10) * 1000000) + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS edt, "
            f"strftime(make_timestamp({s} * 1000000) + INTERVAL 8 HOUR, '%Y-%m-%d') AS cur_date")


PROVINCE_ORDER_WINDOW = f"""WITH {CHANGES}, {LINE_ROWS}, {RAW_LINE_DELTAS}, {dump('base_province', D, 'bp')},
w AS (SELECT (l.ts // 10) * 10 AS s, l.province_id, count(DISTINCT l.order_id) AS order_count,
             sum(x.total_delta)::DECIMAL(16,2) AS order_amount
      FROM line_rows l JOIN deltas x ON l.msg_offset = x.msg_offset GROUP BY 1, 2)
SELECT {_labels('s')}, w.province_id, bp.name AS province_name, order_count, order_amount
FROM w LEFT JOIN bp ON w.province_id = bp.id"""

CLEAN_LOG = f"""
clean AS (
  SELECT msg_offset, payload, CAST(json_extract(payload, '$.ts') AS BIGINT) AS ts,
         strftime(make_timestamp(CAST(json_extract(payload, '$.ts') AS BIGINT) * 1000) + INTERVAL 8 HOUR,
                  '%Y-%m-%d') AS dt,
         json_extract_string(payload, '$.common.mid') AS mid,
         json_extract_string(payload, '$.common.is_new') AS is_new_raw,
         json_type(payload, '$.page') = 'OBJECT' AS has_page,
         coalesce(json_type(payload, '$.start') = 'OBJECT', false) AS has_start
  FROM log_topic
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND (json_type(payload, '$.page') = 'OBJECT' OR json_type(payload, '$.start') = 'OBJECT')
    AND NOT {blank("json_extract_string(payload, '$.common.mid')")}
    AND json_type(payload, '$.ts') IN ('UBIGINT', 'BIGINT')),
first_day AS (
  SELECT mid, CASE WHEN is_new_raw = '1' THEN dt
                   ELSE strftime(CAST(dt AS DATE) - 1, '%Y-%m-%d') END AS first_day
  FROM clean QUALIFY row_number() OVER (PARTITION BY mid ORDER BY ts, msg_offset) = 1),
repaired AS (
  SELECT c.*, CASE WHEN is_new_raw = '1' THEN CASE WHEN c.dt = f.first_day THEN '1' ELSE '0' END
                   ELSE is_new_raw END AS is_new
  FROM clean c JOIN first_day f ON c.mid = f.mid)"""

CLEAN_LOG_STREAM = f"WITH {CLEAN_LOG} SELECT msg_offset, payload FROM clean"
REPAIR_NEW_VISITOR = f"WITH {CLEAN_LOG} SELECT msg_offset, mid, ts, is_new_raw, is_new FROM repaired"

PAGES = f"""
pages AS (
  SELECT msg_offset, ts, dt, mid, is_new, json_extract_string(payload, '$.common.vc') AS vc,
         json_extract_string(payload, '$.common.ch') AS ch, json_extract_string(payload, '$.common.ar') AS ar,
         json_extract_string(payload, '$.common.uid') AS uid,
         json_extract_string(payload, '$.page.page_id') AS page_id,
         json_extract_string(payload, '$.page.last_page_id') AS last_page_id,
         TRY_CAST(json_extract_string(payload, '$.page.during_time') AS BIGINT) AS during_time,
         (ts // 1000 // 10) * 10 AS s
  FROM repaired WHERE has_page AND NOT has_start)"""

TRAFFIC_WINDOW = f"""WITH {CLEAN_LOG}, {PAGES},
flagged AS (SELECT *, CASE WHEN row_number() OVER (PARTITION BY mid, dt ORDER BY ts, msg_offset) = 1 THEN 1 ELSE 0 END
                      AS uv FROM pages)
SELECT {_labels('s')}, vc, ch, ar, is_new, sum(uv)::BIGINT AS uv_ct,
       count_if({blank('last_page_id')}) AS sv_ct, count(*) AS pv_ct, sum(during_time) AS dur_sum
FROM flagged GROUP BY s, vc, ch, ar, is_new"""

HOME_DETAIL_WINDOW = f"""WITH {CLEAN_LOG}, {PAGES},
flagged AS (
  SELECT s, page_id, CASE WHEN row_number() OVER (PARTITION BY mid, page_id, dt ORDER BY ts, msg_offset) = 1
                          THEN 1 ELSE 0 END AS f
  FROM pages WHERE page_id IN ('home', 'good_detail')),
w AS (SELECT s, sum(CASE WHEN page_id = 'home' THEN f ELSE 0 END)::BIGINT AS home_uv_ct,
             sum(CASE WHEN page_id = 'good_detail' THEN f ELSE 0 END)::BIGINT AS good_detail_uv_ct
      FROM flagged GROUP BY s)
SELECT {_labels('s')}, home_uv_ct, good_detail_uv_ct FROM w WHERE home_uv_ct > 0 OR good_detail_uv_ct > 0"""

LOGIN_WINDOW = f"""WITH {CLEAN_LOG}, {PAGES},
logins AS (SELECT * FROM pages WHERE NOT {blank('uid')} AND ({blank('last_page_id')} OR last_page_id = 'login')),
firsts AS (SELECT uid, dt, s FROM logins
           QUALIFY row_number() OVER (PARTITION BY uid, dt ORDER BY ts, msg_offset) = 1),
flagged AS (SELECT s, CASE WHEN date_diff('day', CAST(lag(dt) OVER (PARTITION BY uid ORDER BY dt) AS DATE),
                                           CAST(dt AS DATE)) > 7 THEN 1 ELSE 0 END AS back FROM firsts)
SELECT {_labels('s')}, sum(back)::BIGINT AS back_ct, count(*) AS uu_ct FROM flagged GROUP BY s"""

ORDER_WINDOW = f"""WITH {CHANGES}, {LINE_ROWS},
firsts AS (SELECT user_id, ts, row_number() OVER (PARTITION BY user_id ORDER BY ts, msg_offset) AS ever FROM line_rows
           WHERE user_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY user_id, {local_day('ts')} ORDER BY ts, msg_offset) = 1),
w AS (SELECT (ts // 10) * 10 AS s, count(*) AS order_uu_ct, count_if(ever = 1)::BIGINT AS order_new_ct FROM firsts GROUP BY 1)
SELECT {_labels('s')}, order_uu_ct, order_new_ct FROM w"""

_COMPARED = f"BETWEEN '2026-03-02' AND '{D}'"
STREAM_BATCH_RECONCILIATION = f"""WITH {CHANGES}, {order_lines("BETWEEN '2026-03-01' AND '" + D + "'")},
paid AS (SELECT DISTINCT {d('order_id')} AS order_id, dt FROM changes
         WHERE tbl = 'payment_info' AND type = 'update' AND dt {_COMPARED} AND json_exists(payload, '$.old.payment_status')
           AND {d('payment_status')} = '1602'),
batch AS (
  SELECT dt, 'order_detail' AS fact, id, split_total_amount AS amount FROM fact_lines WHERE dt {_COMPARED}
  UNION ALL
  SELECT p.dt, 'payment', l.id, l.split_total_amount FROM paid p JOIN fact_lines l
    ON l.order_id = p.order_id AND date_diff('day', CAST(l.dt AS DATE), CAST(p.dt AS DATE)) IN (0, 1)),
stream AS (
  SELECT {local_day('ts')} AS dt, 'order_detail' AS fact, id, split_total_amount AS amount FROM ({ORDER_DETAIL_STREAM})
  UNION ALL
  SELECT {local_day('ts')}, 'payment', order_detail_id, split_payment_amount FROM ({PAYMENT_SUCCESS_STREAM})),
b AS (SELECT dt, fact, count(DISTINCT id) AS n, sum(coalesce(amount, 0)) AS amount FROM batch GROUP BY ALL),
s AS (SELECT dt, fact, count(DISTINCT id) AS n, sum(coalesce(amount, 0)) AS amount FROM stream WHERE dt {_COMPARED} GROUP BY ALL),
common AS (SELECT dt, fact, count(*) AS n FROM
           (SELECT dt, fact, id FROM batch WHERE id IS NOT NULL INTERSECT SELECT dt, fact, id FROM stream) GROUP BY ALL)
SELECT dt, fact, coalesce(b.n, 0) AS batch_count, coalesce(s.n, 0) AS stream_count,
       coalesce(b.n, 0) - coalesce(common.n, 0) AS only_batch_count, coalesce(s.n, 0) - coalesce(common.n, 0) AS only_stream_count,
       coalesce(b.amount, 0)::DECIMAL(16,2) AS batch_amount, coalesce(s.amount, 0)::DECIMAL(16,2) AS stream_amount
FROM b FULL JOIN s USING (dt, fact) LEFT JOIN common USING (dt, fact)"""

PAYMENT_SUCCESS_WINDOW = f"""WITH paid AS ({PAYMENT_SUCCESS_STREAM}),
days AS (SELECT user_id, {local_day('ts')} AS day, min(ts) AS ts FROM paid WHERE user_id IS NOT NULL GROUP BY ALL),
flagged AS (SELECT (ts // 10) * 10 AS s, day = min(day) OVER (PARTITION BY user_id) AS never_before FROM days)
SELECT {_labels('s')}, count(*) AS payment_uu_ct, count_if(never_before)::BIGINT AS payment_new_ct FROM flagged GROUP BY s"""

ORDER_CANCEL_STREAM = f"""WITH {CHANGES}, order_lines AS ({ORDER_DETAIL_STREAM}),
cancelled AS (SELECT {d('id')} AS order_id, {d('operate_time')} AS cancel_time, ts, msg_offset FROM changes
              WHERE tbl = 'order_info' AND type = 'update' AND json_exists(payload, '$.old.order_status')
                AND {d('order_status')} = '1003')
SELECT l.id, l.order_id, user_id, province_id, sku_id, sku_name, activity_id, activity_rule_id, coupon_id, sku_num, order_price,
       split_total_amount, split_activity_amount, split_coupon_amount, cancel_time, c.ts
FROM order_lines l JOIN cancelled c ON l.order_id = c.order_id AND l.ts BETWEEN c.ts - 1805 AND c.ts
QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY c.ts DESC, c.msg_offset DESC) = 1"""

ORDER_REFUND_STREAM = f"""WITH {CHANGES},
headers AS (SELECT {d('id')} AS order_id, {d('province_id')} AS province_id FROM changes
            WHERE tbl = 'order_info' AND type IN ('insert', 'bootstrap-insert')
            QUALIFY row_number() OVER (PARTITION BY {d('id')} ORDER BY ts DESC, msg_offset DESC) = 1),
refunds AS (SELECT * FROM changes WHERE tbl = 'order_refund_info' AND type = 'insert' AND {d('id')} IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY {d('id')} ORDER BY ts DESC, msg_offset DESC) = 1)
SELECT {d('id')} AS id, {d('order_id')} AS order_id, {d('user_id')} AS user_id, {d('sku_id')} AS sku_id, province_id,
       {d('refund_type')} AS refund_type, {num('refund_num')} AS refund_num, {money('refund_amount')} AS refund_amount,
       {d('refund_reason_type')} AS refund_reason_type, {d('refund_reason_txt')} AS refund_reason_txt,
       {d('create_time')} AS create_time, ts
FROM refunds LEFT JOIN headers ON {d('order_id')} = headers.order_id"""
