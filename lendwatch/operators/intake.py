"""Application intake as a table job: parse JSON payloads, check fields and cross-field rules.

Field errors are collected together (like a request validator reporting every bad field); the
cross-field rules run only on rows without field errors and report the first one that fails.
Everything is column expressions, so batch and streaming intake share one plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwatch import spec
from lendwatch.functions import columns as C

ALL_FIELDS = spec.APPLICATION_REQUIRED + spec.APPLICATION_OPTIONAL
PAYLOAD_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in ALL_FIELDS])

NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _read_fields(parsed: DataFrame) -> DataFrame:
    """Add ``_v_<field>``: each required field as a finite number or canonical category, null where it is neither.

    Each step has columns of its own. The rules name a field many times, and Spark would repeat one long expression for each.
    """
    numbers = [f for f in spec.APPLICATION_REQUIRED if f not in spec.CATEGORICAL_FEATURES]
    text = {f: F.col(f"_t_{f}") for f in numbers}
    out = parsed.withColumns({f"_t_{f}": C.strip_ws(F.col(f"_p.{f}")) for f in numbers})
    # A cast alone would also take suffixes such as ``38d``.
    out = out.withColumns({f"_d_{f}": F.when(t.rlike(NUMBER), t).try_cast("double") for f, t in text.items()})
    double = {f: F.col(f"_d_{f}") for f in numbers}
    values = {f"_v_{f}": F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d) for f, d in double.items()}
    values |= {f"_v_{f}": C.canonical_category(f, F.col(f"_p.{f}")) for f in spec.APPLICATION_REQUIRED if f in spec.CATEGORICAL_FEATURES}
    return out.withColumns(values).drop(*[f"_{k}_{f}" for f in numbers for k in "td"])


def parse_applications(apps: DataFrame, payload: str = "payload", received_at: str = "received_at") -> DataFrame:
    """Add typed ``app_<field>`` columns, canonical categories, ``errors`` (sorted) and ``accepted``."""
    keys = F.json_object_keys(F.col(payload))
    parsed = apps.withColumn("_keys", keys).withColumn("_p", F.from_json(F.col(payload), PAYLOAD_SCHEMA))
    parsed = _read_fields(parsed)
    cols: dict[str, Column] = {}
    errs: list[Column] = []
    # As the only element of an array, the object can't be followed by other text.
    alone = F.json_array_length(F.concat(F.lit("["), F.col(payload), F.lit("]")))
    malformed = F.col("_keys").isNull() | (F.coalesce(alone, F.lit(0)) != 1)
    for f in spec.APPLICATION_REQUIRED:
        raw = F.col(f"_p.{f}")
        missing = raw.isNull()
        errs.append(F.when(missing, F.lit(f"{f}:missing")))
        if f in spec.CATEGORICAL_FEATURES:
            canon = F.col(f"_v_{f}")
            cols[f"app_{f}"] = canon
            errs.append(F.when(~missing & canon.isNull(), F.lit(f"{f}:domain")))
            continue
        num = F.col(f"_v_{f}")
        is_int = f in spec.APPLICATION_INTEGER_FIELDS
        bad_type = num.isNull() | ((num != F.floor(num)) if is_int else F.lit(False))
        errs.append(F.when(~missing & bad_type, F.lit(f"{f}:type")))
        value = F.when(~bad_type, num)  # the range is checked before integers are narrowed
        cols[f"app_{f}"] = value.try_cast("int") if is_int else value
        if f == "bureau_score":
            bad_range = ~((value == -1) | value.between(300, 900))
        elif f == "number_of_installments":
            bad_range = ~value.isin(*spec.INSTALLMENT_TERMS)
        else:
            lo, hi = spec.APPLICATION_BOUNDS[f]
            bad_range = F.lit(False)
            if lo is not None:
                bad_range = bad_range | (value < lo)
            if hi is not None:
                bad_range = bad_range | (value > hi)
        errs.append(F.when(value.isNotNull() & bad_range, F.lit(f"{f}:range")))
    name = C.strip_ws(F.col("_p.applicant_name"))
    cols["app_applicant_name"] = F.when(name.isNull() | (name == ""), F.lit(spec.UNKNOWN_APPLICANT)).otherwise(name)
    date_text = F.col("_p.loan_origination_date")
    date = C.strict_iso_date(date_text)
    errs.append(F.when(date_text.isNotNull() & (C.strip_ws(date_text) != "") & date.isNull(), F.lit("loan_origination_date:type")))
    cols["app_loan_origination_date"] = date
    field_errors = F.when(malformed, F.array(F.lit("payload:malformed"))).otherwise(F.array_sort(F.array_compact(F.array(*errs))))
    out = parsed.withColumns(cols).withColumn("_field_errors", field_errors)
    city, addr = F.col("app_res_years_at_current_city"), F.col("app_res_years_at_current_address")
    age, occ = F.col("app_age"), F.col("app_years_in_occupation")
    down, cost = F.col("app_down_payment_amount"), F.col("app_loan_asset_cost")
    ratio = F.try_divide(down, cost)
    cross = (
        F.when(addr > city, F.lit("cross:address_years"))
        .when(occ > age - 18, F.lit("cross:occupation_years"))
        .when(down >= cost, F.lit("cross:down_payment_cost"))
        .when(ratio < 0.05, F.lit("cross:down_payment_low"))
        .when(ratio > 0.60, F.lit("cross:down_payment_high"))
        .when(F.col("app_loan_origination_date") > F.to_date(F.col(received_at)), F.lit("cross:future_date"))
    )
    errors = F.when(F.size("_field_errors") > 0, F.col("_field_errors")).otherwise(F.array_compact(F.array(cross)))
    return out.withColumn("errors", errors).withColumn("accepted", F.size("errors") == 0).drop("_keys", "_p", "_field_errors", *[f"_v_{f}" for f in spec.APPLICATION_REQUIRED])


def accepted_features(parsed: DataFrame) -> DataFrame:
    """Accepted applications with typed canonical model inputs under their feature names."""
    acc = parsed.filter("accepted")
    cols = [F.col(f"app_{f}").alias(f) for f in spec.APPLICATION_REQUIRED]
    cols += [F.col("app_applicant_name").alias("applicant_name"), F.col("app_loan_origination_date").alias("loan_origination_date")]
    keep = [c for c in ("application_id", "loan_account_no", "submitted_at", "received_at", "source") if c in parsed.columns]
    return acc.select(*keep, *cols).withColumn(spec.RATIO, C.loan_to_income())
