"""Small synthetic input tables covering the edge-case values that the schemas allow."""

import csv
import io
import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ledgercast.schema import (
    FORECAST_COLUMNS,
    LEDGER_COLUMNS,
    MEASURES,
    REPORT_COLUMNS,
    SERIES_KEY,
    TARGETS,
)
from ledgercast.sources.tables import table_path
from tests.workbooks import build_workbook

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_WEIGHTS_TYPE = pa.list_(pa.struct({"feature": pa.string(), "weight": pa.float64()}))
_FORECAST_ORIGIN_COLUMNS = (
    "country",
    "origin_date",
    "ship_to_party",
    "material",
    "model_type",
    "feature_forecasted",
)
_REGISTRY_COLUMNS = (
    "model_name",
    "model_version",
    "run_id",
    "registered_at",
    "model_path",
    "training_context",
)
_TABLE_COLUMNS = {
    "report_workbooks": ("file_path", "uploaded_at", "workbook"),
    "report_lines": ("file_path", "uploaded_at", "sheet_row", *REPORT_COLUMNS),
    "csv_lines": ("file_path", "line_no", "line_text"),
    "pl_actuals": ("country", *LEDGER_COLUMNS, "loaded_at"),
    "pl_plans": ("country", "report_type", *LEDGER_COLUMNS, "loaded_at"),
    "forecast_wide": (*_FORECAST_ORIGIN_COLUMNS, *FORECAST_COLUMNS),
    "forecast_long": (
        *_FORECAST_ORIGIN_COLUMNS,
        "window_prediction",
        "forecast",
        "exported_at",
    ),
    "model_registry": (*_REGISTRY_COLUMNS, "rmse", "intercept", "weights"),
    "category_lists": ("list_name", "code_kind", "code"),
    "pl_components": ("line_position", "component", "statement_section"),
}
_COLUMN_TYPES = (
    dict.fromkeys(
        (*MEASURES, *FORECAST_COLUMNS, "forecast", "rmse", "intercept"), pa.float64()
    )
    | dict.fromkeys(
        ("sheet_row", "line_no", "model_version", "run_id", "line_position"), pa.int64()
    )
    | dict.fromkeys(
        ("uploaded_at", "loaded_at", "exported_at", "registered_at"), _TIMESTAMP_TYPE
    )
    | {
        "workbook": pa.binary(),
        "window_prediction": pa.int32(),
        "weights": _WEIGHTS_TYPE,
    }
)

NEW_YEAR = datetime(2021, 1, 1, tzinfo=UTC)
BOUNDARY_TIMESTAMPS = [
    NEW_YEAR + timedelta(days=days, microseconds=micros)
    for days in (-500, -366, 0, 59)
    for micros in (-1, 0)
]
ALL_SERIES = [
    *(
        ("US", customer, material)
        for customer in ("0007", "-", None)
        for material in ("K1", "-", None)
    ),
    ("US", "7", "k1 "),
    ("CAN", "0007", "K1"),
    ("MEX", "", 'it\'s "${x}" \\'),
    ("Brazil", "#", "other"),
    ("Brazil", "Ａ", "😀"),
    ("Brazil", "😀", "Ａ"),
    ("us", "0007", "K1"),
    ("São 50%+", " a,b ", "line\nbreak"),
    ("", "0", "`"),
]
PATHS = [
    *(
        f"{country}/{report_type}/{name}"
        for country, report_type, name in [
            ("US", "Actuals", "01 US.xlsm"),
            ("US", "LE0", "US x"),
        ]
    ),
    "US/actuals/xUS Brazil.xlsm",
    "Brazil/Actuals/01 US copy.xlsm",
    "São 50%+/LE3/é Brazil.xlsm",
    "//",
    "007/1.0/c",
    "loose US.xlsm",
    "US/Actuals/old/d.xlsm",
]
PERIODS = [
    "1.202",
    "001.2020",
    "12.2019",
    "12.202",
    "10.2016",
    "11.2019",
    "2.2",
    "3.2015",
    "3.0201",
]
BAD_PERIODS = [
    None,
    "#",
    "2020",
    "13.2019",
    "0.2020",
    " 1.2020",
    "1.2020\n",
    "1.20201",
    "١.2020",
    "9" * 30 + ".2020",
]
BAD_DATES = [
    None,
    "",
    "20191301",
    "20190229",
    "2019011",
    "201901011",
    " 2019010",
    "+2019011",
    "00000101",
    "2019-1-1",
]


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema, filling missing columns with null."""
    types = _COLUMN_TYPES | (
        {"origin_date": pa.date32()} if name == "forecast_long" else {}
    )
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {column: types.get(column, pa.string()) for column in _TABLE_COLUMNS[name]}
        ),
    )


def make_dataframe(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write all input tables as Parquet. Tables with no rows provided are written empty."""
    folder.mkdir(exist_ok=True)
    for name in _TABLE_COLUMNS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            table_path(str(folder), name),
        )
    return str(folder)


def tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    report_types = ["LE0", "LE0", "LE2", "LE3", "LE3", "le0", "Actuals"]
    plans = [
        row | {"report_type": rng.choice(report_types)}
        for row in _generate_ledger_rows(rng, 1500)
    ]
    return {
        "report_workbooks": _generate_workbooks(rng),
        "report_lines": _generate_report_lines(rng),
        "csv_lines": _generate_csv_lines(rng),
        "pl_actuals": _generate_ledger_rows(rng, 1200),
        "pl_plans": plans,
        "forecast_wide": _generate_wide_forecasts(rng),
        "forecast_long": _generate_long_forecasts(rng),
        "model_registry": _generate_registry_rows(rng),
        "category_lists": _generate_category_lists(),
        "pl_components": [
            {
                "line_position": position,
                "component": component,
                "statement_section": rng.choice([None, "cost"]),
            }
            for position, component in [
                (0, "none"),
                (1, "A.b `c`"),
                (2, "a.B `C`"),
                (3, "Labor"),
                (4, ""),
                (99, "x"),
            ]
        ],
    }


def _random_amount(rng: random.Random) -> float | None:
    if rng.random() < 0.3:
        return rng.choice([None, None, math.nan, 0.0, -0.0])
    return rng.randint(-400, 4000) / 4


def _measures(rng: random.Random) -> dict:
    return {name: _random_amount(rng) for name in MEASURES[:-1]}


def _random_series(rng: random.Random) -> dict:
    return dict(zip(SERIES_KEY, rng.choice(ALL_SERIES)))


def _generate_ledger_rows(rng: random.Random, count: int) -> list[dict]:
    rows = []
    for _ in range(count):
        file_date = f"{rng.choice([2017, 2019, 2020, 2020, 2021])}{rng.randint(1, 12):02d}{rng.choice([1, 1, 1, 28]):02d}"
        row = {
            "file_name": rng.choice("abc"),
            "file_date": (
                rng.choice([*BAD_DATES, "20200229"])
                if rng.random() < 0.1
                else file_date
            ),
            "bpc_product": rng.choice([None, "0", "All", "Feed, wet"]),
            "loaded_at": rng.choice(BOUNDARY_TIMESTAMPS),
        }
        rows.append(row | _random_series(rng) | _measures(rng))
    reloaded_rows = [
        row | {"loaded_at": rng.choice(BOUNDARY_TIMESTAMPS)} for row in rows[:60]
    ]
    zero_or_missing = (0.0, -0.0, None, math.nan)
    near_duplicates = [
        rows[0] | {"waste": waste, "repair": repair}
        for waste in zero_or_missing
        for repair in (0.0, None)
    ]
    zero_denominator_rows = [
        {
            "country": "CAN",
            "file_name": "z",
            "ship_to_party": "9",
            "material": "9",
            "loaded_at": NEW_YEAR,
        }
        | {"file_date": f"{year}{month:02d}01", "labor": -0.001}
        for year in (2019, 2020)
        for month in range(1, 13)
    ]
    return rows + reloaded_rows + near_duplicates + zero_denominator_rows


def _random_report_line(rng: random.Random) -> dict:
    labels = {
        "fiscal_year_period": rng.choice(
            BAD_PERIODS if rng.random() < 0.2 else PERIODS
        ),
        "company_code": rng.choice(
            ["Mill", "Mill", "Mill", None, "Result", "result", "Result "]
        ),
        "commercial_name": rng.choice([None, '"Gold", fine ', "é" * 3000, "a\\", "#"]),
    }
    line = labels | _random_series(rng) | _measures(rng)
    return {name: line.get(name) for name in REPORT_COLUMNS}


def _generate_report_lines(rng: random.Random) -> list[dict]:
    lines = [
        {"file_path": path, "uploaded_at": uploaded_at, "sheet_row": 17 + 9000 * i}
        | _random_report_line(rng)
        for path in PATHS
        for uploaded_at in rng.sample(BOUNDARY_TIMESTAMPS, rng.randint(1, 4))
        for i in range(rng.randint(10, 60))
    ]
    detail = {
        "file_path": "CAN/LE2/withdrawn",
        "sheet_row": 17,
        "fiscal_year_period": "5.2018",
        "new_cogs": 2.0,
    }
    total = detail | {"sheet_row": 18, "company_code": "Result"}
    uploads = [
        (detail, BOUNDARY_TIMESTAMPS[0]),
        (total, BOUNDARY_TIMESTAMPS[0]),
        (total, BOUNDARY_TIMESTAMPS[-1]),
    ]
    return lines + [
        line | {"uploaded_at": uploaded_at} for line, uploaded_at in uploads
    ]


def _generate_workbooks(rng: random.Random) -> list[dict]:
    def random_cells() -> list:
        values = [
            "n/a" if value != value else value
            for value in _random_report_line(rng).values()
        ]
        return (
            [rng.choice([1.202, 10.2016, 1e21]), *values[1:]]
            if rng.random() < 0.2
            else values
        )

    def random_workbook() -> bytes:
        header = [
            "Fiscal year/period",
            rng.choice(["COMPANY CODE", "Company Code"]),
            None,
            2020,
            *[None] * 45,
            "Note",
        ]
        data_rows = {17 + 2 * i: random_cells() for i in range(rng.randint(5, 25))}
        return build_workbook({3: ["Title"], 16: header} | data_rows)

    workbooks = {path: random_workbook() for path in PATHS}
    original = workbooks[PATHS[0]]
    workbooks |= {f"MEX/LE0/{i:02d} copy": original for i in range(35)}
    workbooks |= {
        "US/LE0/cut US": original[:-40],
        "US/LE0/empty US": b"",
        "empty too": b"",
        "US/LE0/no sheet": build_workbook({17: [1.202]}, sheet_name="data"),
        "US/LE0/no lines": build_workbook({}),
    }
    return [
        {
            "file_path": path,
            "uploaded_at": rng.choice(BOUNDARY_TIMESTAMPS),
            "workbook": workbooks[path],
        }
        for path in workbooks
    ]


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    def random_record() -> str:
        index_year_month = [
            7,
            rng.choice([2019, 2020, 2020, None, 999]),
            rng.choice([1, 2, 12, 13, None]),
        ]
        buffer = io.StringIO()
        values = [
            value.replace("\n", " ") if isinstance(value, str) else value
            for value in _random_report_line(rng).values()
        ]
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, lineterminator="", quoting=quoting).writerow(
            [*index_year_month, *values]
        )
        return buffer.getvalue()

    def random_line() -> str:
        well_formed = random_record()
        truncated = well_formed.rpartition(",")[0]
        malformed = ["", " ", ",year,month,x", well_formed + ",", "x" + well_formed]
        malformed += [
            truncated + suffix for suffix in ("", ',"1,204.50"', ',"1', ",1d")
        ]
        return rng.choice(malformed) if rng.random() < 0.3 else well_formed

    line_numbers = range(30, 0, -1)
    return [
        {"file_path": path, "line_no": line_no, "line_text": random_line()}
        for line_no in line_numbers
        for path in PATHS
    ]


def _random_forecast_labels(rng: random.Random) -> dict:
    model_type = rng.choice(["lasso", "gbm", "xgboost"] * 3 + ["Lasso"])
    return _random_series(rng) | {
        "model_type": model_type,
        "feature_forecasted": rng.choice([*TARGETS, "gross_profit"]),
    }


def _generate_wide_forecasts(rng: random.Random) -> list[dict]:
    origins = ["2019-12-01", "2020-12-01"] * 6
    origins += [
        None,
        "",
        "01-12-2019",
        "2019-12-1",
        "2019-02-30",
        "2019-12-01 ",
        "2019-11-15",
    ]
    rows = [
        _random_forecast_labels(rng)
        | {"origin_date": rng.choice(origins)}
        | {name: _random_amount(rng) for name in FORECAST_COLUMNS}
        for _ in range(400)
    ]
    return rows + rows[:20]


def _generate_long_forecasts(rng: random.Random) -> list[dict]:
    origins = [
        date(2019, 12, 1),
        date(2020, 1, 1),
        date(2020, 1, 31),
        date(2020, 2, 29),
    ]
    keys = [
        _random_forecast_labels(rng)
        | {
            "origin_date": rng.choice(origins),
            "window_prediction": rng.choice([1, 2, 3, 12]),
        }
        for _ in range(900)
    ]
    rows = [
        key | {"exported_at": exported_at, "forecast": _random_amount(rng)}
        for key in {tuple(key.values()): key for key in keys}.values()
        for exported_at in rng.sample(BOUNDARY_TIMESTAMPS, rng.randint(1, 3))
    ]
    return rows + rows[:50]


def _generate_registry_rows(rng: random.Random) -> list[dict]:
    features = [
        "labor",
        "pbt",
        "ratio_labor",
        "ratio_pbt",
        "c_month_01",
        "c_month_1",
        "c_ship_other",
        "c_ship_7",
        None,
    ]
    features += [
        "c_ship_0007",
        "c_commercial_name_other",
        'c_commercial_name_it\'s "${x}" \\',
        "c_ship_",
        "country",
    ]
    names = [
        f"model_{model_type}_{target}_{h}_month.pkl"
        for model_type in ("lasso", "gbm")
        for target in TARGETS
        for h in (1, 2, 12)
    ]
    names += ["model_lasso_new_cogs_01_month", "model_lasso_new_cogs_3_month"]
    names += ["model_X_a_1_month", "model_a__1_month", "x"]

    def random_weights() -> list | None:
        terms = [
            {"feature": rng.choice(features), "weight": _random_amount(rng)}
            for _ in range(12)
        ]
        return rng.choice([None, [], [None, *terms], terms, terms, terms])

    return [
        {
            "model_name": name,
            "model_version": version,
            "run_id": version,
            "registered_at": NEW_YEAR,
            "model_path": name,
        }
        | {
            "rmse": rng.choice([None, math.nan, 1.0, 1.0, 2.0]),
            "intercept": _random_amount(rng),
            "weights": random_weights(),
        }
        for name in names
        for version in rng.sample(range(1, 12), rng.randint(1, 3))
    ]


def _generate_category_lists() -> list[dict]:
    codes_by_list = {
        ("standard", "customer"): ["0007", "0007", "", "unsold"],
        ("standard", "material"): ["K1", 'it\'s "${x}" \\', "😀"],
        ("brazil", "customer"): ["#", "Ａ"],
        ("brazil", "material"): ["other", "😀", "Ａ"],
    }
    return [
        {"list_name": name, "code_kind": kind, "code": code}
        for (name, kind), codes in codes_by_list.items()
        for code in codes
    ]
