"""Declared schemas of the input tables, as mappings from column name to SQL type."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]


def columns_of_type(sql_type: str, names: str) -> dict[str, str]:
    """Map each whitespace-separated column name to `sql_type`."""
    return dict.fromkeys(names.split(), sql_type)


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast exactly the schema's columns, filling missing ones with null."""
    existing_cols = set(df.columns)
    exprs = {name: f"`{name}`" if name in existing_cols else "null" for name in schema}
    return df.selectExpr(
        *[f"{exprs[name]}::{sql_type} as `{name}`" for name, sql_type in schema.items()]
    )


HOLDINGS_SCHEMA = {
    **columns_of_type("string", "portcode portfolio_name"),
    "asof_dt": "date",
    **columns_of_type(
        "string", "security_symbol security_type_code cusip security_name"
    ),
    "market_value": "decimal(14,2)",
    "percent_assets": "decimal(12,7)",
    "side": "string",
    "loaded_at": "timestamp_ntz",
}

SYMBOL_MAP_SCHEMA = columns_of_type("string", "map_type map_symbol global_id")

# Descriptive attributes of a listing, as opposed to its identifiers.
MARKET_ATTRIBUTES_SCHEMA = {
    **columns_of_type(
        "string",
        """crncy eqy_fund_crncy ultimate_parent_id ultimate_parent_name eqy_sic_code
        gics_sector gics_sector_name gics_industry_group gics_industry_group_name
        gics_industry gics_industry_name gics_sub_industry gics_sub_industry_name""",
    ),
    **columns_of_type(
        "decimal(19,6)",
        """px_last px_yest_close high_52week low_52week chg_pct_5d chg_pct_1m chg_pct_ytd
        curr_entp_val free_cash_flow_yield pe_ratio best_pe_ratio""",
    ),
    **columns_of_type(
        "decimal(19,0)", "volume_avg_3m volume_avg_20d volume_avg_6m short_int"
    ),
    "cur_mkt_cap": "decimal(18,0)",
    **columns_of_type(
        "decimal(18,6)",
        "fcf_yield_with_cur_mkt_cap si_percent_equity_float chg_pct_1yr eqy_beta",
    ),
    "eqy_float": "decimal(18,10)",
    **columns_of_type(
        "timestamp_ntz",
        "high_dt_52week low_dt_52week earnings_conf_call_dt earnings_conf_call_time last_update_dt",
    ),
    **columns_of_type(
        "string",
        """earnings_conf_call_phone_num earnings_conf_call_pin
        dom_earnings_conf_call_phone_num dom_earnings_conf_call_pin last_update""",
    ),
}

MARKET_DAILY_SCHEMA = {
    **columns_of_type(
        "string",
        """global_id company_id client_security_id ticker exch_code feed_code company_name
        id_cusip id_sedol1 id_isin security_typ""",
    ),
    "eqy_shr_outstanding": "decimal(19,3)",
    **MARKET_ATTRIBUTES_SCHEMA,
}

MARKET_HISTORY_SCHEMA = {
    "asof_dt": "date",
    **columns_of_type(
        "string",
        """request_identifier global_id ticker exch_code market_sector_des security_typ
        market_status company_name id_cusip id_sedol1 id_isin""",
    ),
}

MARKET_REQUESTS_SCHEMA = {
    "request_identifier": "string",
    "asof_date": "date",
    **columns_of_type("string", "request_id source_system source_system_security_id"),
}

# The valuation schema was extended three times; each entry holds the columns added in that version.
VALUATION_COLUMNS_BY_VERSION = {
    1: {
        **columns_of_type(
            "string",
            "short_name long_name source_system source_system_security_id global_id",
        ),
        **columns_of_type(
            "decimal(20,6)",
            """rev_growth_next_qtr_vs_pri_yr_pct rev_growth_ntm_vs_pri_yr_pct
            op_margin_next_qtr_pct op_margin_ntm_vs_pri_yr_pct
            eps_next_qtr_pct eps_growth_ntm_vs_pri_yr_pct""",
        ),
        "asof_date": "date",
        "last_user": "string",
        "last_ts": "timestamp_ntz",
    },
    2: columns_of_type(
        "decimal(20,6)",
        """ev_to_ntm_ebit pe_ntm pe_ntm_plus1 rev_growth_ttm_vs_pri_yr_pct
        eps_growth_ttm_vs_pri_yr_pct eps_growth_ntm_plus1_vs_pri_yr_pct short_interest
        days_to_cover dividend_yield insider_ownership_pct stock_perf_ttm
        stock_perf_ttm_minus_eps_growth_ttm sell_side_buy_rating op_margin_ntm_pct
        sales_4wk_pct_chg eps_4wk_pct_chg return_to_sell_side_px_target""",
    ),
    3: columns_of_type(
        "decimal(20,6)", "min_pe_last_5yrs max_pe_last_5yrs avg_pe_last_5yrs"
    ),
    4: {
        **columns_of_type("decimal(38,6)", "cur_mkt_cap cur_entp_val"),
        "px_last": "decimal(20,8)",
        "crncy": "string",
    },
}

VALUATION_SCHEMA = {
    name: sql_type
    for columns in VALUATION_COLUMNS_BY_VERSION.values()
    for name, sql_type in columns.items()
}

ENTITIES_SCHEMA = {
    **columns_of_type("string", "entity_id short_name long_name entity_type"),
    "aliases": "array<string>",
    "seq": "bigint",
}

RELATIONSHIPS_SCHEMA = {
    **columns_of_type(
        "string",
        """edge_id rel_type type_id parent_id parent_short_name
        child_id child_name child_short_name""",
    ),
    "seq": "bigint",
}

DESK_CONFIG_SCHEMA = columns_of_type(
    "string", "entry_name kind portcode side display_name symbol_pattern short_name"
)

LANDED_FILES_SCHEMA = {
    "file_id": "bigint",
    **columns_of_type("string", "kind file_name"),
    "received_at": "timestamp_ntz",
    **columns_of_type("string", "body_text content_disposition"),
    "attachment": "binary",
}

RATING_MASTER_SCHEMA = {
    "master_id": "bigint",
    **columns_of_type(
        "string",
        "store_id security_symbol security_name isin cusip sedol ticker global_id",
    ),
    "rating_date": "date",
    "current_rating": "string",
    "previous_rating_date": "date",
    **columns_of_type("string", "previous_rating rating_trend rating_analysis"),
    **columns_of_type("date", "db_insert_time db_update_time"),
    "store_short_name": "string",
}

RATING_AUDIT_SCHEMA = {
    **columns_of_type("bigint", "audit_id batch_id master_id"),
    **columns_of_type("string", "security_identifier security_name"),
    "is_processed": "int",
    **columns_of_type("string", "error_in upload_rc upload_url error_message"),
    "asof_dt": "date",
    "logged_at": "timestamp_ntz",
}

STORE_ANSWERS_SCHEMA = {
    "answer_id": "bigint",
    **columns_of_type("string", "action target"),
    **columns_of_type("int", "attempt_no status_code"),
    "reason": "string",
}

TABLE_SCHEMAS: dict[str, Schema] = {
    "holdings": HOLDINGS_SCHEMA,
    "symbol_map": SYMBOL_MAP_SCHEMA,
    "market_daily": MARKET_DAILY_SCHEMA,
    "market_history": MARKET_HISTORY_SCHEMA,
    "market_requests": MARKET_REQUESTS_SCHEMA,
    "valuation": VALUATION_SCHEMA,
    "entities": ENTITIES_SCHEMA,
    "relationships": RELATIONSHIPS_SCHEMA,
    "desk_config": DESK_CONFIG_SCHEMA,
    "landed_files": LANDED_FILES_SCHEMA,
    "rating_master": RATING_MASTER_SCHEMA,
    "rating_audit": RATING_AUDIT_SCHEMA,
    "store_answers": STORE_ANSWERS_SCHEMA,
}
