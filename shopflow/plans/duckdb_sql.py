"""Independent DuckDB formulations of the warehouse tables, used as test oracles.

Each constant is one query over the raw input tables registered as views
under their own names (db_topic, log_topic, db_dumps, holiday_days,
rule_changes, keyword_vocab). They restate each table's definition in plain
SQL, without sharing code with the Spark jobs beyond the column lists of the
inputs, so a disagreement points at a defect in one of the two.
"""

from __future__ import annotations

from shopflow.sources.dumps import DUMP_COLUMNS, DUMP_TYPES

D = "2026-03-31"   # report day of the sample tables
B = "2026-03-01"   # day the initial dump is loaded
D1 = "2026-03-30"
D6 = "2026-03-25"  # D - 6
D7 = "2026-03-24"  # D - 7
D29 = "2026-03-02"  # D - 29


def d(f: str) -> str:
    """Text of a data field of a change."""
    return f"json_extract_string(payload, '$.data.{f}')"


def money(f: str) -> str:
    return f"TRY_CAST({d(f)} AS DECIMAL(16,2))"


def num(f: str) -> str:
    return f"TRY_CAST({d(f)} AS BIGINT)"


def local_day(sec: str) -> str:
    return f"strftime(make_timestamp(({sec}) * 1000000) + INTERVAL 8 HOUR, '%Y-%m-%d')"


def local_time(sec: str) -> str:
    return f"strftime(make_timestamp(({sec}) * 1000000) + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S')"


def blank(x: str) -> str:
    return f"({x} IS NULL OR regexp_replace({x}, '[\\s　]', '', 'g') = '')"


# Shop changes, identical payloads once (earliest delivery kept).
CHANGES = f"""
dedup_changes AS (
  SELECT min(msg_offset) AS msg_offset, payload FROM db_topic WHERE json_valid(payload) GROUP BY payload),
changes AS (
  SELECT msg_offset, payload,
         json_extract_string(payload, '$.table') AS tbl,
         json_extract_string(payload, '$.type') AS type,
         CAST(json_extract(payload, '$.ts') AS BIGINT) AS ts,
         {local_day("CAST(json_extract(payload, '$.ts') AS BIGINT)")} AS dt
  FROM dedup_changes
  WHERE json_type(payload) = 'OBJECT' AND json_extract_string(payload, '$.database') = 'shopdb'
    AND json_type(payload, '$.ts') IN ('UBIGINT', 'BIGINT'))"""

# Behaviour records, identical payloads once, with a numeric ts.
LOG = f"""
dedup_log AS (
  SELECT min(msg_offset) AS msg_offset, payload FROM log_topic WHERE json_valid(payload) GROUP BY payload),
records AS (
  SELECT msg_offset, payload, CAST(json_extract(payload, '$.ts') AS BIGINT) AS ts,
         strftime(make_timestamp(CAST(json_extract(payload, '$.ts') AS BIGINT) * 1000) + INTERVAL 8 HOUR,
                  '%Y-%m-%d') AS dt,
         strftime(make_timestamp(CAST(json_extract(payload, '$.ts') AS BIGINT) * 1000) + INTERVAL 8 HOUR,
                  '%Y-%m-%d %H:%M:%S') AS local_time
  FROM dedup_log
  WHERE json_type(payload) = 'OBJECT' AND json_type(payload, '$.ts') IN ('UBIGINT', 'BIGINT')),
page_views AS (
  SELECT msg_offset, ts, dt, local_time,
         json_extract_string(payload, '$.common.ar') AS province_id,
         json_extract_string(payload, '$.common.ba') AS brand,
         json_extract_string(payload, '$.common.ch') AS channel,
         json_extract_string(payload, '$.common.is_new') AS is_new,
         json_extract_string(payload, '$.common.md') AS model,
         json_extract_string(payload, '$.common.mid') AS mid_id,
         json_extract_string(payload, '$.common.os') AS operate_system,
         json_extract_string(payload, '$.common.uid') AS user_id,
         json_extract_string(payload, '$.common.vc') AS version_code,
         json_extract_string(payload, '$.common.sid') AS session_id,
         json_extract_string(payload, '$.page.item') AS page_item,
         json_extract_string(payload, '$.page.item_type') AS page_item_type,
         json_extract_string(payload, '$.page.last_page_id') AS last_page_id,
         json_extract_string(payload, '$.page.page_id') AS page_id,
         json_extract_string(payload, '$.page.from_pos_id') AS from_pos_id,
         json_extract_string(payload, '$.page.from_pos_seq') AS from_pos_seq,
         json_extract_string(payload, '$.page.refer_id') AS refer_id,
         TRY_CAST(json_extract_string(payload, '$.page.during_time') AS BIGINT) AS during_time
  FROM records
  WHERE NOT {blank("json_extract_string(payload, '$.page.page_id')")}
    AND NOT {blank("json_extract_string(payload, '$.common.mid')")})"""


def dump(table: str, day: str, alias: str | None = None, distinct: bool = True) -> str:
    """CTE of one table's dump of one day, malformed lines dropped."""
    cols = DUMP_COLUMNS[table]
    types = DUMP_TYPES.get(table, {})
    sel = []
    for i, c in enumerate(cols):
        v = f"nullif(p[{i + 1}], '')"
        sel.append(f"TRY_CAST({v} AS {types[c].upper()}) AS {c}" if c in types else f"{v} AS {c}")
    src = f"SELECT {'DISTINCT ' if distinct else ''}line FROM db_dumps WHERE source_table = '{table}' AND dt = '{day}'"
    body = ("SELECT " + ", ".join(sel) + f" FROM (SELECT string_split(line, chr(9)) AS p FROM ({src})) "
            f"WHERE len(p) = {len(cols)}")
    return f"{alias or table} AS ({body})"


def order_lines(where_days: str, mode: str = "daily", name: str = "fact_lines") -> str:
    """CTE `name`: fact_order_detail rows (daily: matched within the same change day)."""
    kind = "insert" if mode == "daily" else "bootstrap-insert"
    keyed = "AND dt " + where_days if mode == "daily" else ""
    same = lambda a, b: f"AND {a}.dt = {b}.dt" if mode == "daily" else ""
    out_dt = "l.dt" if mode == "daily" else "substr(l.create_time, 1, 10)"
    return f"""
{name}_l AS (
  SELECT msg_offset, ts, dt, {d('id')} AS id, {d('order_id')} AS order_id, {d('sku_id')} AS sku_id,
         {d('create_time')} AS create_time, {num('sku_num')} AS sku_num, {money('order_price')} AS order_price,
         {money('split_total_amount')} AS split_total_amount, {money('split_activity_amount')} AS split_activity_amount,
         {money('split_coupon_amount')} AS split_coupon_amount
  FROM changes WHERE tbl = 'order_detail' AND type = '{kind}' {keyed}),
{name}_h AS (
  SELECT dt, {d('id')} AS order_id, {d('user_id')} AS user_id, {d('province_id')} AS province_id
  FROM changes WHERE tbl = 'order_info' AND type = '{kind}' {keyed}
  QUALIFY row_number() OVER (PARTITION BY {d('id')}{', dt' if mode == 'daily' else ''} ORDER BY ts DESC, msg_offset DESC) = 1),
{name}_a AS (
  SELECT dt, {d('order_detail_id')} AS id, {d('activity_id')} AS activity_id, {d('activity_rule_id')} AS activity_rule_id
  FROM changes WHERE tbl = 'order_detail_activity' AND type = '{kind}' {keyed}
  QUALIFY row_number() OVER (PARTITION BY {d('order_detail_id')}{', dt' if mode == 'daily' else ''} ORDER BY ts DESC, msg_offset DESC) = 1),
{name}_c AS (
  SELECT dt, {d('order_detail_id')} AS id, {d('coupon_id')} AS coupon_id
  FROM changes WHERE tbl = 'order_detail_coupon' AND type = '{kind}' {keyed}
  QUALIFY row_number() OVER (PARTITION BY {d('order_detail_id')}{', dt' if mode == 'daily' else ''} ORDER BY ts DESC, msg_offset DESC) = 1),
{name} AS (
  SELECT l.id, l.order_id, h.user_id, l.sku_id, h.province_id, a.activity_id, a.activity_rule_id, c.coupon_id,
         substr(l.create_time, 1, 10) AS date_id, l.create_time, l.sku_num,
         CAST(l.sku_num * l.order_price AS DECIMAL(16,2)) AS split_original_amount,
         coalesce(l.split_activity_amount, 0)::DECIMAL(16,2) AS split_activity_amount,
         coalesce(l.split_coupon_amount, 0)::DECIMAL(16,2) AS split_coupon_amount,
         l.split_total_amount, {out_dt} AS dt
  FROM {name}_l l
  LEFT JOIN {name}_h h ON l.order_id = h.order_id {same('l', 'h')}
  LEFT JOIN {name}_a a ON l.id = a.id {same('l', 'a')}
  LEFT JOIN {name}_c c ON l.id = c.id {same('l', 'c')})"""


SKU_DIM = f"""
{dump('sku_info', D, 'si')}, {dump('spu_info', D, 'sp')}, {dump('base_category3', D, 'c3')},
{dump('base_category2', D, 'c2')}, {dump('base_category1', D, 'c1')}, {dump('base_trademark', D, 'tm')},
{dump('sku_attr_value', D, 'sav')}, {dump('sku_sale_attr_value', D, 'ssav')},
attrs AS (
  SELECT sku_id, list({{'attr_id': attr_id, 'value_id': value_id, 'attr_name': attr_name, 'value_name': value_name}}
                      ORDER BY attr_id, value_id, attr_name, value_name) AS sku_attr_values
  FROM (SELECT DISTINCT sku_id, attr_id, value_id, attr_name, value_name FROM sav) GROUP BY sku_id),
sale_attrs AS (
  SELECT sku_id, list({{'sale_attr_id': sale_attr_id, 'sale_attr_value_id': sale_attr_value_id,
                       'sale_attr_name': sale_attr_name, 'sale_attr_value_name': sale_attr_value_name}}
                      ORDER BY sale_attr_id, sale_attr_value_id, sale_attr_name, sale_attr_value_name)
         AS sku_sale_attr_values
  FROM (SELECT DISTINCT sku_id, sale_attr_id, sale_attr_value_id, sale_attr_name, sale_attr_value_name FROM ssav)
  GROUP BY sku_id),
dim_sku AS (
  SELECT si.id, si.price, si.sku_name, si.sku_desc, si.weight,
         CASE si.is_sale WHEN '1' THEN true WHEN '0' THEN false END AS is_sale,
         si.spu_id, sp.spu_name, si.category3_id, c3.name AS category3_name, c3.category2_id,
         c2.name AS category2_name, c2.category1_id, c1.name AS category1_name, si.tm_id, tm.tm_name,
         a.sku_attr_values, s.sku_sale_attr_values, si.create_time, '{D}' AS dt
  FROM si LEFT JOIN sp ON si.spu_id = sp.id LEFT JOIN c3 ON si.category3_id = c3.id
  LEFT JOIN c2 ON c3.category2_id = c2.id LEFT JOIN c1 ON c2.category1_id = c1.id
  LEFT JOIN tm ON si.tm_id = tm.id LEFT JOIN attrs a ON si.id = a.sku_id LEFT JOIN sale_attrs s ON si.id = s.sku_id)"""

DIM_SKU = f"WITH {SKU_DIM} SELECT * FROM dim_sku"

DIM_COUPON = f"""WITH {dump('coupon_info', D, 'c')}, {dump('base_dic', D, 'dic')}
SELECT c.id, c.coupon_name, c.coupon_type AS coupon_type_code, t.dic_name AS coupon_type_name,
       c.condition_amount, c.condition_num, c.activity_id, c.benefit_amount, c.benefit_discount,
       CASE c.coupon_type
         WHEN '3201' THEN '满' || c.condition_amount::VARCHAR || '元减' || c.benefit_amount::VARCHAR || '元'
         WHEN '3202' THEN '满' || c.condition_num::VARCHAR || '件打' || c.benefit_discount::VARCHAR || '折'
         WHEN '3203' THEN '减' || c.benefit_amount::VARCHAR || '元' END AS benefit_rule,
       c.create_time, c.range_type AS range_type_code, r.dic_name AS range_type_name, c.limit_num, c.taken_count,
       c.start_time, c.end_time, c.operate_time, c.expire_time, '{D}' AS dt
FROM c LEFT JOIN dic t ON c.coupon_type = t.dic_code LEFT JOIN dic r ON c.range_type = r.dic_code"""

DIM_ACTIVITY = f"""WITH {dump('activity_rule', D, 'r')}, {dump('activity_info', D, 'i')}, {dump('base_dic', D, 'dic')}
SELECT r.id AS activity_rule_id, i.id AS activity_id, i.activity_name, r.activity_type AS activity_type_code,
       dic.dic_name AS activity_type_name, i.activity_desc, i.start_time, i.end_time, i.create_time,
       r.condition_amount, r.condition_num, r.benefit_amount, r.benefit_discount,
       CASE r.activity_type
         WHEN '3101' THEN '满' || r.condition_amount::VARCHAR || '元减' || r.benefit_amount::VARCHAR || '元'
         WHEN '3102' THEN '满' || r.condition_num::VARCHAR || '件打' || r.benefit_discount::VARCHAR || ' 折'
         WHEN '3103' THEN '打' || r.benefit_discount::VARCHAR || '折' END AS benefit_rule,
       r.benefit_level, '{D}' AS dt
FROM r LEFT JOIN i ON r.activity_id = i.id LEFT JOIN dic ON r.activity_type = dic.dic_code"""

PROVINCE_DIM = f"""{dump('base_province', D, 'bp')}, {dump('base_region', D, 'br')},
dim_province AS (
  SELECT bp.id, bp.name AS province_name, bp.area_code, bp.iso_code, bp.iso_3166_2, bp.region_id, br.region_name,
         '{D}' AS dt FROM bp LEFT JOIN br ON bp.region_id = br.id)"""

DIM_PROVINCE = f"WITH {PROVINCE_DIM} SELECT * FROM dim_province"
DIM_PROMOTION_POS = f"WITH {dump('promotion_pos', D, 'p')} SELECT *, '{D}' AS dt FROM p"
DIM_PROMOTION_REFER = f"WITH {dump('promotion_refer', D, 'p')} SELECT *, '{D}' AS dt FROM p"

DIM_DATE = """
SELECT strftime(x, '%Y-%m-%d') AS date_id, CAST(weekofyear(x) AS INTEGER) AS week_id,
       CAST(isodow(x) AS INTEGER) AS week_day, CAST(day(x) AS INTEGER) AS day, CAST(month(x) AS INTEGER) AS month,
       CAST(quarter(x) AS INTEGER) AS quarter, CAST(year(x) AS INTEGER) AS year,
       CASE WHEN h.date_id IS NOT NULL THEN h.is_workday WHEN isodow(x) <= 5 THEN '1' ELSE '0' END AS is_workday,
       h.holiday_id
FROM (SELECT unnest(generate_series(DATE '2025-01-01', DATE '2026-12-31', INTERVAL 1 DAY))::DATE AS x) days
LEFT JOIN holiday_days h ON strftime(x, '%Y-%m-%d') = h.date_id"""

USER_FIELDS = ["id", "login_name", "nick_name", "name", "phone_num", "email", "user_level", "birthday", "gender",
               "create_time", "operate_time"]
_USER_SEL = ", ".join(f"{d(f)} AS {f}" for f in USER_FIELDS)

DIM_USER_INIT = f"""WITH {CHANGES}
SELECT {_USER_SEL}, '{B}' AS start_date, '9999-12-31' AS end_date FROM changes
WHERE tbl = 'user_info' AND type = 'bootstrap-insert' AND {d('id')} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {d('id')} ORDER BY ts DESC, msg_offset DESC) = 1"""

DIM_USER_ZIP = f"""WITH {CHANGES},
starts AS (
  SELECT * FROM (
    SELECT {_USER_SEL}, '{B}' AS start_date FROM changes
    WHERE tbl = 'user_info' AND type = 'bootstrap-insert' AND {d('id')} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {d('id')} ORDER BY ts DESC, msg_offset DESC) = 1)
  UNION ALL
  SELECT * FROM (
    SELECT {_USER_SEL}, dt AS start_date FROM changes
    WHERE tbl = 'user_info' AND type IN ('insert', 'update') AND dt > '{B}' AND dt <= '{D}' AND {d('id')} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {d('id')}, dt ORDER BY ts DESC, msg_offset DESC) = 1))
SELECT {", ".join(USER_FIELDS)}, start_date,
       coalesce(strftime(CAST(lead(start_date) OVER (PARTITION BY id ORDER BY start_date) AS DATE) - 1, '%Y-%m-%d'),
                '9999-12-31') AS end_date
FROM starts"""

FACT_CART_ADD = f"""WITH {CHANGES}
SELECT {d('id')} AS id, {d('user_id')} AS user_id, {d('sku_id')} AS sku_id, dt AS date_id,
       {local_time('ts')} AS create_time,
       CASE WHEN type = 'insert' THEN {num('sku_num')}
            ELSE CAST({d('sku_num')} AS BIGINT) - CAST(json_extract_string(payload, '$.old.sku_num') AS BIGINT) END
         AS sku_num, dt
FROM changes
WHERE tbl = 'cart_info' AND dt = '{D}' AND (type = 'insert' OR (
  type = 'update' AND json_exists(payload, '$.old.sku_num')
  AND regexp_full_match(coalesce({d('sku_num')}, ''), '-?[0-9]+')
  AND regexp_full_match(coalesce(json_extract_string(payload, '$.old.sku_num'), ''), '-?[0-9]+')
  AND CAST({d('sku_num')} AS BIGINT) > CAST(json_extract_string(payload, '$.old.sku_num') AS BIGINT)))"""

_ON_D = f"= '{D}'"
FACT_ORDER_DETAIL = f"WITH {CHANGES}, {order_lines(_ON_D)} SELECT * FROM fact_lines"

PAYMENTS = f"""
pay AS (
  SELECT {d('order_id')} AS order_id, {d('payment_type')} AS payment_type, {d('callback_time')} AS callback_time
  FROM changes WHERE tbl = 'payment_info' AND type = 'update' AND dt = '{D}'
    AND json_exists(payload, '$.old.payment_status') AND {d('payment_status')} = '1602'
  QUALIFY row_number() OVER (PARTITION BY {d('order_id')} ORDER BY ts DESC, msg_offset DESC) = 1)"""

FACT_PAYMENT = f"""WITH {CHANGES}, {dump('base_dic', D, 'dic')}, {PAYMENTS},
pl AS (
  SELECT {d('id')} AS id, {d('order_id')} AS order_id, {d('sku_id')} AS sku_id, {num('sku_num')} AS sku_num,
         {money('order_price')} AS order_price, {money('split_total_amount')} AS split_total_amount,
         {money('split_activity_amount')} AS split_activity_amount, {money('split_coupon_amount')} AS split_coupon_amount
  FROM changes WHERE tbl = 'order_detail' AND type = 'insert' AND dt IN ('{D1}', '{D}')),
ph AS (
  SELECT {d('id')} AS order_id, {d('user_id')} AS user_id, {d('province_id')} AS province_id FROM changes
  WHERE tbl = 'order_info' AND type = 'insert' AND dt IN ('{D1}', '{D}')
  QUALIFY row_number() OVER (PARTITION BY {d('id')} ORDER BY ts DESC, msg_offset DESC) = 1),
pa AS (
  SELECT {d('order_detail_id')} AS id, {d('activity_id')} AS activity_id, {d('activity_rule_id')} AS activity_rule_id
  FROM changes WHERE tbl = 'order_detail_activity' AND type = 'insert' AND dt IN ('{D1}', '{D}')
  QUALIFY row_number() OVER (PARTITION BY {d('order_detail_id')} ORDER BY ts DESC, msg_offset DESC) = 1),
pc AS (
  SELECT {d('order_detail_id')} AS id, {d('coupon_id')} AS coupon_id FROM changes
  WHERE tbl = 'order_detail_coupon' AND type = 'insert' AND dt IN ('{D1}', '{D}')
  QUALIFY row_number() OVER (PARTITION BY {d('order_detail_id')} ORDER BY ts DESC, msg_offset DESC) = 1)
SELECT pl.id, pl.order_id, ph.user_id, pl.sku_id, ph.province_id, pa.activity_id, pa.activity_rule_id, pc.coupon_id,
       pay.payment_type AS payment_type_code, dic.dic_name AS payment_type_name,
       substr(pay.callback_time, 1, 10) AS date_id, pay.callback_time, pl.sku_num,
       CAST(pl.sku_num * pl.order_price AS DECIMAL(16,2)) AS split_original_amount,
       coalesce(pl.split_activity_amount, 0)::DECIMAL(16,2) AS split_activity_amount,
       coalesce(pl.split_coupon_amount, 0)::DECIMAL(16,2) AS split_coupon_amount,
       coalesce(pl.split_total_amount, 0)::DECIMAL(16,2) AS split_payment_amount, '{D}' AS dt
FROM pay JOIN pl ON pl.order_id = pay.order_id
LEFT JOIN ph ON pl.order_id = ph.order_id LEFT JOIN pa ON pl.id = pa.id LEFT JOIN pc ON pl.id = pc.id
LEFT JOIN dic ON pay.payment_type = dic.dic_code"""

FACT_CART_SNAPSHOT = f"""WITH {dump('cart_info', D, 'c')}
SELECT id, user_id, sku_id, sku_name, sku_num, '{D}' AS dt FROM c WHERE is_ordered = '0'"""

FACT_COUPON_USED = f"""WITH {CHANGES}
SELECT {d('id')} AS id, {d('coupon_id')} AS coupon_id, {d('user_id')} AS user_id, {d('order_id')} AS order_id,
       substr({d('used_time')}, 1, 10) AS date_id, {d('used_time')} AS payment_time,
       substr({d('used_time')}, 1, 10) AS dt
FROM changes WHERE tbl = 'coupon_use' AND type = 'update' AND dt = '{D}' AND {d('used_time')} IS NOT NULL"""

FACT_FAVOR_ADD = f"""WITH {CHANGES}
SELECT {d('id')} AS id, {d('user_id')} AS user_id, {d('sku_id')} AS sku_id, substr({d('create_time')}, 1, 10) AS date_id,
       {d('create_time')} AS create_time, dt
FROM changes WHERE tbl = 'favor_info' AND type = 'insert' AND dt = '{D}'"""

FACT_PAGE_VIEW = f"""WITH {LOG}
SELECT province_id, brand, channel, is_new, model, mid_id, operate_system, user_id, version_code, page_item,
       page_item_type, last_page_id, page_id, from_pos_id, from_pos_seq, refer_id, dt AS date_id,
       local_time AS view_time, session_id, during_time, dt
FROM page_views WHERE dt = '{D}'"""

FACT_REGISTER = f"""WITH {CHANGES}, {LOG},
reg AS (
  SELECT user_id, channel, province_id, version_code, mid_id, brand, model, operate_system, dt FROM page_views
  WHERE page_id = 'register' AND user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, dt ORDER BY ts, msg_offset) = 1)
SELECT {d('id')} AS user_id, substr({d('create_time')}, 1, 10) AS date_id, {d('create_time')} AS create_time,
       reg.channel, reg.province_id, reg.version_code, reg.mid_id, reg.brand, reg.model, reg.operate_system,
       changes.dt
FROM changes LEFT JOIN reg ON {d('id')} = reg.user_id AND changes.dt = reg.dt
WHERE tbl = 'user_info' AND type = 'insert' AND changes.dt = '{D}'"""

LOGINS = f"""
logins AS (
  SELECT session_id, user_id, dt AS date_id, local_time AS login_time, channel, province_id, version_code, mid_id,
         brand, model, operate_system, dt
  FROM page_views WHERE NOT {blank('user_id')}
  QUALIFY row_number() OVER (PARTITION BY session_id, dt ORDER BY ts, msg_offset) = 1)"""

FACT_LOGIN = f"WITH {LOG}, {LOGINS} SELECT * FROM logins WHERE dt = '{D}'"

FACT_TRADE_FLOW = f"""WITH {CHANGES},
ev AS (SELECT *, CASE WHEN type = 'bootstrap-insert' THEN '{B}' ELSE dt END AS step FROM changes
       WHERE type = 'bootstrap-insert' OR (dt > '{B}' AND dt <= '{D}')),
o AS (
  SELECT {d('id')} AS id, {d('user_id')} AS user_id, {d('province_id')} AS province_id, {d('create_time')} AS create_time,
         {money('original_total_amount')} AS a1, {money('activity_reduce_amount')} AS a2,
         {money('coupon_reduce_amount')} AS a3, {money('total_amount')} AS a4, step AS o_step
  FROM ev WHERE tbl = 'order_info' AND type IN ('insert', 'bootstrap-insert')
  QUALIFY row_number() OVER (PARTITION BY {d('id')} ORDER BY ts DESC, msg_offset DESC) = 1),
f AS (
  SELECT o.id, {d('create_time')} AS finish_time, step AS f_step FROM ev JOIN o ON {d('order_id')} = o.id
  WHERE tbl = 'order_status_log' AND type IN ('insert', 'bootstrap-insert') AND {d('order_status')} = '1004'
    AND step >= o.o_step
  QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY step, ts, msg_offset) = 1),
p AS (
  SELECT o.id, {d('callback_time')} AS payment_time, {money('total_amount')} AS payment_amount
  FROM ev JOIN o ON {d('order_id')} = o.id LEFT JOIN f ON f.id = o.id
  WHERE tbl = 'payment_info' AND {d('payment_status')} = '1602'
    AND (type = 'bootstrap-insert' OR (type = 'update' AND json_exists(payload, '$.old.payment_status')))
    AND step >= o.o_step AND (f.f_step IS NULL OR step <= f.f_step)
  QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY step DESC, ts DESC, msg_offset DESC) = 1)
SELECT o.id, o.user_id, o.province_id, substr(o.create_time, 1, 10) AS order_date_id, o.create_time AS order_time,
       substr(p.payment_time, 1, 10) AS payment_date_id, p.payment_time, substr(f.finish_time, 1, 10) AS finish_date_id,
       f.finish_time, o.a1 AS order_original_amount, o.a2 AS order_activity_amount, o.a3 AS order_coupon_amount,
       o.a4 AS order_total_amount, p.payment_amount, coalesce(substr(f.finish_time, 1, 10), '9999-12-31') AS dt
FROM o LEFT JOIN p ON o.id = p.id LEFT JOIN f ON o.id = f.id"""


# ------------------------------------------------------------------ summaries

def _in(lo: str, hi: str = D) -> str:
    return f"BETWEEN '{lo}' AND '{hi}'"


SKU_ATTRS = ("s.sku_name, s.category1_id, s.category1_name, s.category2_id, s.category2_name, s.category3_id, "
             "s.category3_name, s.tm_id, s.tm_name")
ORDER_MEASURES = ("count(DISTINCT order_id) AS order_count_1d, sum(sku_num) AS order_num_1d, "
                  "sum(split_original_amount)::DECIMAL(16,2) AS order_original_amount_1d, "
                  "sum(split_activity_amount)::DECIMAL(16,2) AS activity_reduce_amount_1d, "
                  "sum(split_coupon_amount)::DECIMAL(16,2) AS coupon_reduce_amount_1d, "
                  "sum(split_total_amount)::DECIMAL(16,2) AS order_total_amount_1d")
M1 = ("order_count_1d, order_num_1d, order_original_amount_1d, activity_reduce_amount_1d, coupon_reduce_amount_1d, "
      "order_total_amount_1d")


def _usku(days: str) -> str:
    return f"""{CHANGES}, {order_lines(days)}, {SKU_DIM},
usku AS (
  SELECT a.user_id, a.sku_id, {SKU_ATTRS}, {M1}, a.dt FROM (
    SELECT user_id, sku_id, dt, {ORDER_MEASURES} FROM fact_lines GROUP BY user_id, sku_id, dt) a
  LEFT JOIN dim_sku s ON a.sku_id = s.id)"""


USER_SKU_ORDER_1D = f"WITH {_usku(_ON_D)} SELECT * FROM usku"
USER_ORDER_1D = f"""WITH {CHANGES}, {order_lines(_ON_D)}
SELECT user_id, {ORDER_MEASURES}, dt FROM fact_lines GROUP BY user_id, dt"""

CART_ADDS = FACT_CART_ADD.replace(f"WITH {CHANGES}\n", "")
USER_CART_ADD_1D = f"""WITH {CHANGES}, cart_adds AS ({CART_ADDS})
SELECT user_id, count(*) AS cart_add_count_1d, sum(sku_num) AS cart_add_num_1d, dt FROM cart_adds GROUP BY user_id, dt"""

PAYMENT_ROWS = FACT_PAYMENT.replace(f"WITH {CHANGES}, ", "WITH ")
USER_PAYMENT_1D = f"""WITH {CHANGES}, payments AS ({PAYMENT_ROWS})
SELECT user_id, count(DISTINCT order_id) AS payment_count_1d, sum(sku_num) AS payment_num_1d,
       sum(split_payment_amount)::DECIMAL(16,2) AS payment_amount_1d, dt FROM payments GROUP BY user_id, dt"""

PROV_MEASURES = ("count(DISTINCT order_id) AS order_count_1d, "
                 "sum(split_original_amount)::DECIMAL(16,2) AS order_original_amount_1d, "
                 "sum(split_activity_amount)::DECIMAL(16,2) AS activity_reduce_amount_1d, "
                 "sum(split_coupon_amount)::DECIMAL(16,2) AS coupon_reduce_amount_1d, "
                 "sum(split_total_amount)::DECIMAL(16,2) AS order_total_amount_1d")
P1 = "order_count_1d, order_original_amount_1d, activity_reduce_amount_1d, coupon_reduce_amount_1d, order_total_amount_1d"


def _prov(days: str) -> str:
    return f"""{CHANGES}, {order_lines(days)}, {PROVINCE_DIM},
prov AS (
  SELECT a.province_id, p.province_name, p.area_code, p.iso_code, p.iso_3166_2, {P1}, a.dt FROM (
    SELECT province_id, dt, {PROV_MEASURES} FROM fact_lines GROUP BY province_id, dt) a
  LEFT JOIN dim_province p ON a.province_id = p.id)"""


PROVINCE_ORDER_1D = f"WITH {_prov(_ON_D)} SELECT * FROM prov"

COUPON_USES = FACT_COUPON_USED.replace(f"WITH {CHANGES}\n", "").replace(f" AND dt = '{D}'", "")
USER_COUPON_USED_1D = f"""WITH {CHANGES}, {dump('coupon_info', D, 'ci')}, {dump('base_dic', D, 'dic')},
uses AS ({COUPON_USES}),
cpn AS (
  SELECT ci.id, ci.coupon_name, ci.coupon_type AS coupon_type_code, dic.dic_name AS coupon_type_name,
         CASE ci.coupon_type
           WHEN '3201' THEN '满' || ci.condition_amount::VARCHAR || '元减' || ci.benefit_amount::VARCHAR || '元'
           WHEN '3202' THEN '满' || ci.condition_num::VARCHAR || '件打' || ci.benefit_discount::VARCHAR || '折'
           WHEN '3203' THEN '减' || ci.benefit_amount::VARCHAR || '元' END AS benefit_rule
  FROM ci LEFT JOIN dic ON ci.coupon_type = dic.dic_code),
ucu AS (
  SELECT u.user_id, u.coupon_id, cpn.coupon_name, cpn.coupon_type_code, cpn.coupon_type_name, cpn.benefit_rule,
         u.used_count_1d, u.dt
  FROM (SELECT user_id, coupon_id, dt, count(*) AS used_count_1d FROM uses WHERE dt = '{D}'
        GROUP BY user_id, coupon_id, dt) u LEFT JOIN cpn ON u.coupon_id = cpn.id)
SELECT * FROM ucu"""

FAVOR_ADDS = FACT_FAVOR_ADD.replace(f"WITH {CHANGES}\n", "")
SKU_FAVOR_ADD_1D = f"""WITH {CHANGES}, {SKU_DIM}, favs AS ({FAVOR_ADDS}),
sfa AS (
  SELECT f.sku_id, {SKU_ATTRS}, f.favor_add_count_1d, f.dt
  FROM (SELECT sku_id, dt, count(*) AS favor_add_count_1d FROM favs GROUP BY sku_id, dt) f
  LEFT JOIN dim_sku s ON f.sku_id = s.id)
SELECT * FROM sfa"""

SESSIONS = """
sessions AS (
  SELECT session_id, mid_id, brand, model, operate_system, version_code, channel, sum(during_time) AS during_time_1d,
         count(*) AS page_count_1d, dt
  FROM page_views GROUP BY session_id, mid_id, brand, model, operate_system, version_code, channel, dt)"""
SESSION_PAGE_VIEW_1D = f"WITH {LOG}, {SESSIONS} SELECT * FROM sessions WHERE dt = '{D}'"
VISITORS = """
visitors AS (
  SELECT mid_id, brand, model, operate_system, page_id, sum(during_time) AS during_time_1d, count(*) AS view_count_1d,
         dt
  FROM page_views GROUP BY mid_id, brand, model, operate_system, page_id, dt)"""
VISITOR_PAGE_VIEW_1D = f"WITH {LOG}, {VISITORS} SELECT * FROM visitors WHERE dt = '{D}'"

ND_COLS = []
for _n, _lo in ((7, D6), (30, D29)):
    for _m, _money in (("order_count", False), ("order_num", False), ("order_original_amount", True),
                       ("activity_reduce_amount", True), ("coupon_reduce_amount", True), ("order_total_amount", True)):
        _e = f"sum(CASE WHEN dt BETWEEN '{_lo}' AND '{D}' THEN {_m}_1d ELSE 0 END)"
        ND_COLS.append(f"{_e}{'::DECIMAL(16,2)' if _money else ''} AS {_m}_{_n}d")

_BETWEEN_30 = _in(D29)
USKU_ND = f"""
usku_nd AS (
  SELECT a.user_id, a.sku_id, {SKU_ATTRS}, a.* EXCLUDE (user_id, sku_id), '{D}' AS dt FROM (
    SELECT user_id, sku_id, {", ".join(ND_COLS)} FROM usku GROUP BY user_id, sku_id) a
  LEFT JOIN dim_sku s ON a.sku_id = s.id)"""
USER_SKU_ORDER_ND = f"WITH {_usku(_BETWEEN_30)}, {USKU_ND} SELECT * FROM usku_nd"

PROV_ND_COLS = []
for _n, _lo in ((7, D6), (30, D29)):
    for _m, _money in (("order_count", False), ("order_original_amount", True), ("activity_reduce_amount", True),
                       ("coupon_reduce_amount", True), ("order_total_amount", True)):
        _e = f"sum(CASE WHEN dt BETWEEN '{_lo}' AND '{D}' THEN {_m}_1d ELSE 0 END)"
        PROV_ND_COLS.append(f"{_e}{'::DECIMAL(16,2)' if _money else ''} AS {_m}_{_n}d")
PROV_ND = f"""
prov_nd AS (
  SELECT a.province_id, p.province_name, p.area_code, p.iso_code, p.iso_3166_2, a.* EXCLUDE (province_id),
         '{D}' AS dt FROM (
    SELECT province_id, {", ".join(PROV_ND_COLS)} FROM prov GROUP BY province_id) a
  LEFT JOIN dim_province p ON a.province_id = p.id)"""
PROVINCE_ORDER_ND = f"WITH {_prov(_BETWEEN_30)}, {PROV_ND} SELECT * FROM prov_nd"

_AFTER_B = f"BETWEEN '2026-03-02' AND '{D}'"
ORDER_TD = f"""{CHANGES}, {order_lines(_AFTER_B)}, {order_lines('', mode='initial', name='hist_lines')},
all_lines AS (SELECT * FROM fact_lines UNION ALL SELECT * FROM hist_lines WHERE date_id <= '{D}'),
order_td AS (
  SELECT user_id, min(date_id) AS order_date_first, max(date_id) AS order_date_last,
         count(DISTINCT order_id) AS order_count_td, sum(sku_num) AS order_num_td,
         sum(split_original_amount)::DECIMAL(16,2) AS original_amount_td,
         sum(split_activity_amount)::DECIMAL(16,2) AS activity_reduce_amount_td,
         sum(split_coupon_amount)::DECIMAL(16,2) AS coupon_reduce_amount_td,
         sum(split_total_amount)::DECIMAL(16,2) AS total_amount_td, '{D}' AS dt
  FROM all_lines WHERE user_id IS NOT NULL GROUP BY user_id)"""
USER_ORDER_TD = f"WITH {ORDER_TD} SELECT * FROM order_td"

LOGIN_TD = f"""{LOG}, {LOGINS},
login_td AS (
  SELECT user_id, min(date_id) AS login_date_first, max(date_id) AS login_date_last, count(*) AS login_count_td,
         '{D}' AS dt
  FROM logins WHERE dt BETWEEN '{B}' AND '{D}' AND user_id IS NOT NULL GROUP BY user_id)"""
USER_LOGIN_TD = f"WITH {LOGIN_TD} SELECT * FROM login_td"

BRAND_ORDER_1D = f"""WITH {CHANGES}, {order_lines(_ON_D)}, {SKU_DIM}
SELECT s.tm_id, max(s.tm_name) AS tm_name, count(DISTINCT l.order_id) AS order_count_1d,
       count(DISTINCT l.user_id) AS order_user_count_1d, l.dt
FROM fact_lines l JOIN dim_sku s ON l.sku_id = s.id GROUP BY s.tm_id, l.dt"""

BRAND_USER_ORDER_1D = f"""WITH {CHANGES}, {order_lines(_ON_D)}, {SKU_DIM}
SELECT s.tm_id, s.tm_name, l.user_id, count(DISTINCT l.order_id) AS order_count_1d, l.dt
FROM fact_lines l LEFT JOIN dim_sku s ON l.sku_id = s.id GROUP BY s.tm_id, s.tm_name, l.user_id, l.dt"""

BRAND_ORDER_ND = f"""WITH {CHANGES}, {order_lines(_BETWEEN_30)}, {SKU_DIM},
daily AS (
  SELECT s.tm_id, max(s.tm_name) AS tm_name, l.dt, count(DISTINCT l.order_id) AS n
  FROM fact_lines l JOIN dim_sku s ON l.sku_id = s.id GROUP BY s.tm_id, l.dt),
counts AS (
  SELECT tm_id, max(tm_name) AS tm_name, sum(CASE WHEN dt >= '{D6}' THEN n ELSE 0 END) AS order_count_7d,
         sum(n) AS order_count_30d FROM daily GROUP BY tm_id),
users AS (
  SELECT s.tm_id, count(DISTINCT CASE WHEN l.dt >= '{D6}' THEN l.user_id END) AS order_user_count_7d,
         count(DISTINCT l.user_id) AS order_user_count_30d
  FROM fact_lines l JOIN dim_sku s ON l.sku_id = s.id GROUP BY s.tm_id)
SELECT c.tm_id, c.tm_name, c.order_count_7d, u.order_user_count_7d, c.order_count_30d, u.order_user_count_30d,
       '{D}' AS dt
FROM counts c JOIN users u ON c.tm_id IS NOT DISTINCT FROM u.tm_id"""


# ------------------------------------------------------------------ reports

def _round2(num: str, den: str, scale: int) -> str:
    return f"CAST(CAST(((2 * {scale} * ({num}) + ({den})) // (2 * ({den}))) AS DECIMAL(38,0)) / 100 AS DECIMAL(16,2))"


PERIODS = "(SELECT * FROM (VALUES (1), (7), (30)) t(recent_days))"

TRAFFIC_STATS_BY_CHANNEL = f"""WITH {LOG}, {SESSIONS}
SELECT '{D}' AS dt, CAST(p.recent_days AS INTEGER) AS recent_days, s.channel, count(DISTINCT s.mid_id) AS uv_count,
       CAST(sum(s.during_time_1d) // (count(s.during_time_1d) * 1000) AS BIGINT) AS avg_duration_sec,
       CAST(sum(s.page_count_1d) // count(s.page_count_1d) AS BIGINT) AS avg_page_count,
       count(*) AS sv_count, {_round2('count_if(s.page_count_1d = 1)', 'count(*)', 100)} AS bounce_rate
FROM sessions s JOIN {PERIODS} p ON s.dt BETWEEN strftime(DATE '{D}' - (p.recent_days - 1), '%Y-%m-%d') AND '{D}'
GROUP BY p.recent_days, s.channel"""

PAGE_PATH = f"""WITH {LOG},
steps AS (
  SELECT session_id, page_id, row_number() OVER (PARTITION BY session_id ORDER BY ts, msg_offset) AS n,
         lead(page_id) OVER (PARTITION BY session_id ORDER BY ts, msg_offset) AS nxt
  FROM page_views WHERE dt = '{D}')
SELECT '{D}' AS dt, 'step-' || n || ':' || page_id AS source, 'step-' || (n + 1) || ':' || coalesce(nxt, 'out') AS target,
       count(*) AS path_count
FROM steps GROUP BY 2, 3"""

USER_CHANGE = f"""WITH {LOG}, {LOGINS},
u AS (SELECT user_id, max(date_id) AS last, max(CASE WHEN date_id < '{D}' THEN date_id END) AS prev
      FROM logins WHERE dt BETWEEN '{B}' AND '{D}' AND user_id IS NOT NULL GROUP BY user_id)
SELECT '{D}' AS dt, count_if(last = '{D7}') AS user_churn_count,
       count_if(last = '{D}' AND prev IS NOT NULL AND date_diff('day', CAST(prev AS DATE), DATE '{D}') > 7)
         AS user_back_count
FROM u"""

USER_RETENTION = f"""WITH {LOGIN_TD}
SELECT '{D}' AS dt, login_date_first AS create_date,
       CAST(date_diff('day', CAST(login_date_first AS DATE), DATE '{D}') AS INTEGER) AS retention_day,
       count_if(login_date_last = '{D}') AS retention_count, count(*) AS new_user_count,
       {_round2("count_if(login_date_last = '" + D + "')", 'count(*)', 10000)} AS retention_rate
FROM login_td WHERE login_date_first BETWEEN '{D7}' AND '{D1}' GROUP BY login_date_first"""

USER_STATS = f"""WITH {LOGIN_TD}
SELECT '{D}' AS dt, CAST(p.recent_days AS INTEGER) AS recent_days,
       count_if(login_date_first BETWEEN strftime(DATE '{D}' - (p.recent_days - 1), '%Y-%m-%d') AND '{D}')
         AS new_user_count,
       count_if(login_date_last BETWEEN strftime(DATE '{D}' - (p.recent_days - 1), '%Y-%m-%d') AND '{D}')
         AS active_user_count
FROM {PERIODS} p LEFT JOIN login_td ON true GROUP BY p.recent_days"""

USER_ACTION_FUNNEL = f"""WITH {LOG}, {CHANGES}, {order_lines(_ON_D)}, cart_adds AS ({CART_ADDS}),
payments AS ({PAYMENT_ROWS})
SELECT '{D}' AS dt,
  (SELECT count(DISTINCT mid_id) FROM page_views WHERE dt = '{D}' AND page_id = 'home') AS home_count,
  (SELECT count(DISTINCT mid_id) FROM page_views WHERE dt = '{D}' AND page_id = 'good_detail') AS good_detail_count,
  (SELECT count(DISTINCT user_id) FROM cart_adds) AS cart_count,
  (SELECT count(DISTINCT user_id) FROM fact_lines) AS order_count,
  (SELECT count(DISTINCT user_id) FROM payments) AS payment_count"""

NEW_ORDER_USER_STATS = f"""WITH {ORDER_TD}
SELECT '{D}' AS dt, CAST(p.recent_days AS INTEGER) AS recent_days,
       count_if(order_date_first BETWEEN strftime(DATE '{D}' - (p.recent_days - 1), '%Y-%m-%d') AND '{D}')
         AS new_order_user_count
FROM {PERIODS} p LEFT JOIN order_td ON true GROUP BY p.recent_days"""

_LAST7 = _in(D6)
ORDER_CONTINUOUSLY_USER_COUNT = f"""WITH {CHANGES}, {order_lines(_LAST7)},
days AS (SELECT DISTINCT user_id, dt FROM fact_lines WHERE user_id IS NOT NULL),
runs AS (SELECT user_id, dt, lead(dt, 2) OVER (PARTITION BY user_id ORDER BY dt) AS d2 FROM days)
SELECT '{D}' AS dt, count(DISTINCT CASE WHEN date_diff('day', CAST(dt AS DATE), CAST(d2 AS DATE)) = 2
                                        THEN user_id END) AS order_continuously_user_count
FROM runs"""

REPEAT_PURCHASE_BY_BRAND = f"""WITH {_usku(_BETWEEN_30)}, {USKU_ND},
per AS (SELECT user_id, tm_id, max(tm_name) AS tm_name, sum(order_count_30d) AS n FROM usku_nd
        WHERE user_id IS NOT NULL AND tm_id IS NOT NULL GROUP BY user_id, tm_id)
SELECT '{D}' AS dt, tm_id, max(tm_name) AS tm_name, {_round2('count_if(n > 1)', 'count(*)', 10000)} AS order_repeat_rate
FROM per WHERE n >= 1 GROUP BY tm_id"""


def _order_stats(keys: str) -> str:
    return f"""WITH {_usku(_BETWEEN_30)}, {USKU_ND},
rows AS (
  SELECT {keys}, user_id, 1 AS recent_days, order_count_1d AS c FROM usku WHERE dt = '{D}'
  UNION ALL SELECT {keys}, user_id, 7, order_count_7d FROM usku_nd
  UNION ALL SELECT {keys}, user_id, 30, order_count_30d FROM usku_nd)
SELECT '{D}' AS dt, CAST(recent_days AS INTEGER) AS recent_days, {keys}, sum(c) AS order_count,
       count(DISTINCT user_id) AS order_user_count
FROM rows WHERE c > 0 GROUP BY recent_days, {keys}"""


ORDER_STATS_BY_BRAND = _order_stats("tm_id, tm_name")
ORDER_STATS_BY_CATEGORY = _order_stats(
    "category1_id, category1_name, category2_id, category2_name, category3_id, category3_name")

SKU_CART_TOP3_BY_CATEGORY = f"""WITH {SKU_DIM}, {dump('cart_info', D, 'cart')},
per AS (SELECT sku_id, sum(sku_num) AS cart_num FROM cart WHERE is_ordered = '0' GROUP BY sku_id),
ranked AS (
  SELECT s.category1_id, s.category1_name, s.category2_id, s.category2_name, s.category3_id, s.category3_name,
         per.sku_id, s.sku_name, per.cart_num,
         rank() OVER (PARTITION BY s.category1_id, s.category2_id, s.category3_id ORDER BY per.cart_num DESC) AS rk
  FROM per JOIN dim_sku s ON per.sku_id = s.id)
SELECT '{D}' AS dt, * EXCLUDE (rk), CAST(rk AS INTEGER) AS rk FROM ranked WHERE rk <= 3"""

SKU_FAVOR_TOP3_BY_BRAND = SKU_FAVOR_ADD_1D.replace("SELECT * FROM sfa", f"""
SELECT '{D}' AS dt, tm_id, tm_name, sku_id, sku_name, favor_add_count_1d AS favor_count, CAST(rk AS INTEGER) AS rk
FROM (SELECT *, rank() OVER (PARTITION BY tm_id ORDER BY favor_add_count_1d DESC) AS rk FROM sfa WHERE dt = '{D}')
WHERE rk <= 3""")

ORDER_TO_PAY_INTERVAL_AVG = f"""WITH flow AS ({FACT_TRADE_FLOW})
SELECT '{D}' AS dt,
       CAST(trunc(sum(epoch(CAST(payment_time AS TIMESTAMP)) - epoch(CAST(order_time AS TIMESTAMP)))
                  / count(*)) AS BIGINT) AS order_to_pay_interval_avg
FROM flow WHERE payment_date_id = '{D}'"""

ORDER_BY_PROVINCE = f"""WITH {_prov(_BETWEEN_30)}, {PROV_ND}
SELECT '{D}' AS dt, 1 AS recent_days, province_id, province_name, area_code, iso_code, iso_3166_2,
       order_count_1d AS order_count, order_original_amount_1d AS order_total_amount FROM prov WHERE dt = '{D}'
UNION ALL
SELECT '{D}', 7, province_id, province_name, area_code, iso_code, iso_3166_2, order_count_7d,
       order_original_amount_7d FROM prov_nd
UNION ALL
SELECT '{D}', 30, province_id, province_name, area_code, iso_code, iso_3166_2, order_count_30d,
       order_original_amount_30d FROM prov_nd"""

COUPON_STATS = USER_COUPON_USED_1D.replace("SELECT * FROM ucu", f"""
SELECT '{D}' AS dt, coupon_id, max(coupon_name) AS coupon_name, sum(used_count_1d) AS used_count,
       count(DISTINCT user_id) AS used_user_count FROM ucu GROUP BY coupon_id""")
