"""Fixed schemas of the lender's feeds and tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_INSTANT = TimestampType()


def _build_schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Application CSV columns, in the standard header order.
APPLICATION_COLUMNS = (
    "application_id",
    "event_time",
    "customer_id",
    "region_code",
    "product_type",
    "requested_amount",
    "term_months",
    "credit_score",
    "risk_level",
    "decision_status",
    "approved_amount",
    "channel",
    "employee_review_flag",
    "processing_time_sec",
)
_APPLICATION_STRING_FIELDS = dict.fromkeys(APPLICATION_COLUMNS, _TEXT)
RAW_APPLICATION = _build_schema(**_APPLICATION_STRING_FIELDS)
CLEANED_APPLICATION = _build_schema(
    **{
        **_APPLICATION_STRING_FIELDS,
        **dict.fromkeys(("requested_amount", "approved_amount"), DoubleType()),
        **dict.fromkeys(("term_months", "credit_score", "processing_time_sec"), _INT),
        "employee_review_flag": BooleanType(),
        "event_ts": _INSTANT,
        **dict.fromkeys(("is_approved", "is_manual_review", "is_rejected"), _INT),
    }
)
APPLICATION_UPDATE = _build_schema(
    update_seq=_LONG, delivered_at=_INSTANT, **_APPLICATION_STRING_FIELDS
)
DELIVERED_FILE = _build_schema(file_name=_TEXT, delivered_at=_INSTANT, content=_TEXT)

# Call table columns. The primary key is call_id.
CALL_COLUMNS = (
    "call_id",
    "call_time",
    "client_id",
    "region_code",
    "campaign_type",
    "call_status",
    "client_response",
    "duration_sec",
    "follow_up_required",
)
_CALL_STRING_FIELDS = dict.fromkeys(CALL_COLUMNS, _TEXT)
# Source durations are unsigned 32-bit integers, so they require LongType.
CALL = _build_schema(**{**_CALL_STRING_FIELDS, "duration_sec": _LONG})
CALL_IMPORT = _build_schema(
    import_seq=_LONG, imported_at=_INSTANT, **_CALL_STRING_FIELDS
)

DOCUMENTS = ArrayType(_build_schema(type=_TEXT, status=_TEXT))
# JSON payload of an application message, with fields in serialization order.
MESSAGE = _build_schema(
    application_id=_TEXT,
    customer=_build_schema(customer_id=_TEXT, region=_TEXT),
    loan=_build_schema(amount=_INT, term_months=_INT),
    scoring=_build_schema(score=_INT, risk_level=_TEXT),
    documents=DOCUMENTS,
    decision_status=_TEXT,
    submitted_at=_TEXT,
)
# Flattened message table, with one row per document.
FLAT_MESSAGE = _build_schema(
    application_id=_TEXT,
    customer_id=_TEXT,
    region_code=_TEXT,
    amount=_INT,
    term_months=_INT,
    score=_INT,
    risk_level=_TEXT,
    document_type=_TEXT,
    document_status=_TEXT,
    decision_status=_TEXT,
    submitted_at=_TEXT,
)
MESSAGE_LOG = _build_schema(
    log_offset=_LONG, topic_partition=_INT, broker_ts=_INSTANT, value=BinaryType()
)
LOG_POSITION = ("topic_partition", "log_offset")
LOG_ORDER = ("broker_ts", *LOG_POSITION)
OUTBOX = _build_schema(
    loan_no=_LONG,
    customer_id=_TEXT,
    region_code=_TEXT,
    amount=_INT,
    term_months=_INT,
    score=_INT,
    risk_level=_TEXT,
    documents=DOCUMENTS,
    decision_status=_TEXT,
    submit_offset_sec=_LONG,
)

ALLOWED_CODE = _build_schema(field_name=_TEXT, code=_TEXT)
