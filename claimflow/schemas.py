"""Declared schemas and column orders of every table the warehouse writes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

AUDIT_COLUMNS = ["source_file", "record_hash", "ingested_at", "record_source"]
LANDING_COLUMNS = ["batch_file", "landed_at"]


@dataclass(frozen=True)
class SourceSpec:
    """A landed source: its name, business key and raw columns in file order."""

    name: str
    key: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def bronze_columns(self) -> list[str]:
        return self.columns + AUDIT_COLUMNS

    @property
    def landed_schema(self) -> StructType:
        return StructType(
            self.schema.fields
            + [StructField("batch_file", StringType()), StructField("landed_at", TimestampType())]
        )

    @property
    def bronze_schema(self) -> StructType:
        return StructType(
            self.schema.fields
            + [
                StructField("source_file", StringType()),
                StructField("record_hash", StringType()),
                StructField("ingested_at", TimestampType()),
                StructField("record_source", StringType()),
            ]
        )


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


CLAIMS = SourceSpec(
    "claims",
    "claim_id",
    StructType(
        _strings("claim_id", "member_id", "provider_id", "service_date", "diagnosis_code", "procedure_code")
        + [StructField("billed_amount", DoubleType()), StructField("paid_amount", DoubleType())]
        + _strings("claim_status")
    ),
)
MEMBERS = SourceSpec(
    "members",
    "member_id",
    StructType(_strings("member_id", "full_name", "date_of_birth", "gender", "city", "state", "plan_id")),
)
PROVIDERS = SourceSpec(
    "providers",
    "provider_id",
    StructType(_strings("provider_id", "provider_name", "specialty", "npi", "city", "state")),
)
SOURCES = {s.name: s for s in (CLAIMS, MEMBERS, PROVIDERS)}


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t) for n, t in fields])


S, D, TS, DT, L, B = StringType(), DoubleType(), TimestampType(), DateType(), LongType(), BooleanType()

MEMBER_CLAIMS_SCHEMA = _schema(
    ("claim_id", S), ("member_id", S), ("member_name", S), ("date_of_birth", DT), ("gender", S),
    ("member_city", S), ("member_state", S), ("plan_id", S), ("provider_id", S), ("provider_name", S),
    ("provider_specialty", S), ("npi", S), ("provider_city", S), ("provider_state", S),
    ("service_date", DT), ("claim_month", DT), ("diagnosis_code", S), ("procedure_code", S),
    ("claim_status", S), ("billed_amount", D), ("paid_amount", D), ("patient_responsibility", D),
    ("is_high_cost_claim", B), ("source_file", S), ("ingested_at", TS), ("last_touched_at", TS),
    ("record_source", S),
)
CLAIM_QUALITY_METRICS_SCHEMA = _schema(
    ("claim_month", DT), ("plan_id", S), ("claim_status", S), ("claim_count", L),
    ("total_billed_amount", D), ("total_paid_amount", D), ("average_patient_responsibility", D),
    ("source_max_last_touched_at", TS),
)
MONTHLY_COST_SCHEMA = _schema(
    ("claim_month", DT), ("plan_id", S), ("member_state", S), ("total_claims", L),
    ("distinct_members", L), ("distinct_providers", L), ("total_billed_amount", D),
    ("total_paid_amount", D), ("average_paid_amount", D), ("source_max_last_touched_at", TS),
    ("paid_to_billed_ratio", D),
)
SPECIALTY_SUMMARY_SCHEMA = _schema(
    ("claim_month", DT), ("provider_specialty", S), ("provider_state", S), ("total_claims", L),
    ("distinct_providers", L), ("distinct_members", L), ("total_paid_amount", D),
    ("average_patient_responsibility", D), ("high_cost_claim_count", L),
    ("source_max_last_touched_at", TS),
)
CLAIMS_REJECTS_SCHEMA = _schema(
    ("claim_id", S), ("record_hash", S), ("member_id", S), ("provider_id", S), ("paid_amount", D),
    ("source_file", S), ("reason", S),
)
CHECK_RESULT_SCHEMA = _schema(
    ("layer", S), ("table_name", S), ("check_type", S), ("column_name", S), ("success", B),
    ("unexpected_count", L),
)
STAGE_SCHEMA = StructType(
    [
        StructField("stage", S), StructField("started_at", TS), StructField("finished_at", TS),
        StructField("duration_seconds", D), StructField("records_in", L), StructField("records_out", L),
        StructField("records_dropped", L), StructField("error_count", L), StructField("status", S),
        StructField("errors", ArrayType(S)),
    ]
)
RUN_LOG_SCHEMA = _schema(
    ("run_id", S), ("pipeline_name", S), ("layer", S), ("started_at", TS), ("finished_at", TS),
    ("status", S), ("stages", ArrayType(STAGE_SCHEMA)),
)

# Tables the warehouse writes, by layer, with their declared schemas.
LAYER_TABLES = {
    "bronze": {s.name: s.bronze_schema for s in (CLAIMS, MEMBERS, PROVIDERS)},
    "silver": {
        "member_claims": MEMBER_CLAIMS_SCHEMA,
        "claim_quality_metrics": CLAIM_QUALITY_METRICS_SCHEMA,
    },
    "gold": {
        "monthly_cost_by_plan_state": MONTHLY_COST_SCHEMA,
        "provider_specialty_summary": SPECIALTY_SUMMARY_SCHEMA,
    },
}


def columns_of(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields]
