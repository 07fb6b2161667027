"""Column names and constants of the profit-and-loss data model."""

from collections.abc import Iterable

DIMENSION_COLUMNS = (
    "company_code_id",
    "commercial_name",
    "bpc_customer",
    "bpc_product",
    "ship_to_party",
    "material",
)
REPORT_TEXT_COLUMNS = ("fiscal_year_period", "company_code", *DIMENSION_COLUMNS)

# The 41 P&L line items, in report order. Quantities are in tons, all others in USD.
QUANTITIES = ("sales_qty_total_mt", "p3_sales_qty_total_mt")
REVENUES = ("gross_revenue_usd", "discounts_usd", "new_net_revenue", "n3p_net_revenue")
COSTS = (
    "net_corn",
    "raw_material_other",
    "utilities",
    "waste",
    "repair",
    "labor",
    "ohmfg",
    "supplies_and_packaging",
    "supplies_indirect",
    "depreciation",
    "p3_freight_usd",
    "logistics",
    "cos_other",
    "new_cogs",
)
RESULT_MEASURES = (
    "freight_usd",
    "intercompany_cost_elimination",
    "gross_profit",
    "sga_total",
    "other_income_expense",
    "operating_income",
    "other_non_operating_income_loss",
    "special_items",
    "interco_dividends",
    "charge_back",
    "exchange_gain_loss",
    "intercompany_financing_cost",
    "financing_costs",
    "fees_and_royalties",
    "pbt",
    "taxes_on_income",
    "net_income",
    "minority_income",
    "adj_minority_income",
    "total_net_income",
    "group_net_income",
)
MEASURES = (*QUANTITIES, *REVENUES, *COSTS, *RESULT_MEASURES)

# A report sheet has 49 columns; a published actuals table has 50.
REPORT_COLUMNS = (*REPORT_TEXT_COLUMNS, *MEASURES)
LEDGER_TEXT_COLUMNS = ("file_name", "file_date", "company_name", *DIMENSION_COLUMNS)
LEDGER_COLUMNS = (*LEDGER_TEXT_COLUMNS, *MEASURES)

# Target measures for planning and forecasting, mapped to their display names in the reports.
TARGET_CAPTIONS = {
    "p3_sales_qty_total_mt": "3P Sales Qty Total MT",
    "n3p_net_revenue": "N3P Net Revenue",
    "new_cogs": "New COGS",
    "operating_income": "Operating Income",
}
TARGETS = tuple(TARGET_CAPTIONS)
TONS = "p3_sales_qty_total_mt"
REVENUE = "n3p_net_revenue"

# Measures used for the models' year-over-year ratio features.
TREND_MEASURES = (
    "new_cogs",
    "raw_material_other",
    "net_corn",
    "labor",
    "depreciation",
    "gross_profit",
    "new_net_revenue",
    "n3p_net_revenue",
)
RATIOS = tuple(f"ratio_{measure}" for measure in TREND_MEASURES)
NUMERIC_INPUTS = (*QUANTITIES, *COSTS, *RATIOS)

CODE_COLUMNS = ("ship_to_party", "material")
SERIES_KEY = ("country", *CODE_COLUMNS)
PANEL_KEY = (*SERIES_KEY, "month_start")
DELIVERY_KEY = ("file_path", "uploaded_at")

HORIZONS = tuple(range(1, 13))
MODEL_FAMILIES = ("lasso", "gbm", "xgboost")
ACTUALS, BUDGET = "Actuals", "LE0"
PLAN_ROUNDS = (BUDGET, "LE2", "LE3")
LABEL_COLUMNS = tuple(f"target_{horizon}_month" for horizon in HORIZONS)
FORECAST_COLUMNS = tuple(f"forecast_{horizon}" for horizon in HORIZONS)
FORECAST_ORIGIN_KEY = (
    "country",
    "origin_date",
    *CODE_COLUMNS,
    "model_type",
    "feature_forecasted",
)
FORECAST_KEY = (*FORECAST_ORIGIN_KEY, "window_prediction")


def build_schema_ddl(columns: Iterable[str], data_type: str) -> str:
    """Build a DDL schema string that declares all ``columns`` as ``data_type``."""
    return ", ".join(f"`{name}` {data_type}" for name in columns)


REPORT_SCHEMA = f"{build_schema_ddl(REPORT_TEXT_COLUMNS, 'string')}, {build_schema_ddl(MEASURES, 'double')}"
LEDGER_SCHEMA = f"{build_schema_ddl(LEDGER_TEXT_COLUMNS, 'string')}, {build_schema_ddl(MEASURES, 'double')}"
