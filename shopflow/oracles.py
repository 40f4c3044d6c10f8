"""Registry of the DuckDB test oracles, keyed by table name."""

from __future__ import annotations

from shopflow.plans import duckdb_sql as batch
from shopflow.streaming import duckdb_sql as stream

_BATCH = ["DIM_SKU", "DIM_COUPON", "DIM_ACTIVITY", "DIM_PROVINCE", "DIM_PROMOTION_POS", "DIM_PROMOTION_REFER",
          "DIM_DATE", "DIM_USER_INIT", "DIM_USER_ZIP", "FACT_CART_ADD", "FACT_ORDER_DETAIL", "FACT_PAYMENT",
          "FACT_CART_SNAPSHOT", "FACT_COUPON_USED", "FACT_FAVOR_ADD", "FACT_PAGE_VIEW", "FACT_REGISTER", "FACT_LOGIN",
          "FACT_TRADE_FLOW", "USER_SKU_ORDER_1D", "USER_ORDER_1D", "USER_CART_ADD_1D", "USER_PAYMENT_1D",
          "PROVINCE_ORDER_1D", "USER_COUPON_USED_1D", "SKU_FAVOR_ADD_1D", "SESSION_PAGE_VIEW_1D",
          "VISITOR_PAGE_VIEW_1D", "USER_SKU_ORDER_ND", "PROVINCE_ORDER_ND", "USER_ORDER_TD", "USER_LOGIN_TD",
          "BRAND_ORDER_1D", "BRAND_USER_ORDER_1D", "BRAND_ORDER_ND", "TRAFFIC_STATS_BY_CHANNEL", "PAGE_PATH", "USER_CHANGE",
          "USER_RETENTION", "USER_STATS", "USER_ACTION_FUNNEL", "NEW_ORDER_USER_STATS",
          "ORDER_CONTINUOUSLY_USER_COUNT", "REPEAT_PURCHASE_BY_BRAND", "ORDER_STATS_BY_BRAND",
          "ORDER_STATS_BY_CATEGORY", "SKU_CART_TOP3_BY_CATEGORY", "SKU_FAVOR_TOP3_BY_BRAND",
          "ORDER_TO_PAY_INTERVAL_AVG", "ORDER_BY_PROVINCE", "COUPON_STATS"]
_STREAM = ["CURRENT_RULES", "COMPACT_KEYED_CHANGELOG", "CART_ADD_STREAM", "FIRST_OF_DAY_FLAGS", "CART_ADD_WINDOW",
           "COMMENT_FACT_STREAM", "ORDER_DETAIL_STREAM", "PAYMENT_SUCCESS_STREAM", "REVISION_DELTAS",
           "PROVINCE_ORDER_WINDOW", "CLEAN_LOG_STREAM", "REPAIR_NEW_VISITOR", "TRAFFIC_WINDOW",
           "HOME_DETAIL_WINDOW", "LOGIN_WINDOW", "ORDER_WINDOW", "STREAM_BATCH_RECONCILIATION",
           "PAYMENT_SUCCESS_WINDOW", "ORDER_CANCEL_STREAM", "ORDER_REFUND_STREAM"]

ORACLE_SQL: dict[str, str] = {
    **{n.lower(): getattr(batch, n) for n in _BATCH},
    **{n.lower(): getattr(stream, n) for n in _STREAM},
}
