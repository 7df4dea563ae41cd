"""Raw JSON landing lines: schema inference, rescuing parse into bronze, and the JSON sink.

Every line is parsed once into ``map<string, variant>``: the variant keeps each value's
JSON kind (string, integer, decimal number, boolean, object, array, null), so a value of the
wrong kind can be told apart from a missing one and kept, as written, in ``_rescued_data``
instead of failing the load. Lines that are not JSON objects are kept whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from orderpulse.config import EVENT_COLUMNS
from orderpulse.functions.category import strip_white_space
from orderpulse.functions.timeutil import utc_date

# The fixed, all-nullable schema of an order event.
EVENT_SCHEMA = StructType(
    [
        StructField("order_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("product_id", StringType()),
        StructField("category", StringType()),
        StructField("quantity", LongType()),
        StructField("unit_price", DoubleType()),
        StructField("discount", DoubleType()),
        StructField("payment_method", StringType()),
        StructField("device_type", StringType()),
        StructField("event_timestamp", TimestampType()),
    ]
)

TEXT_FIELDS = ["order_id", "customer_id", "product_id", "category", "payment_method", "device_type"]
NUMBER_FIELDS = ["unit_price", "discount"]

# ISO-8601 event time: date, 'T' or a space, time, optional fraction, optional zone.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})$"

# Written timestamps: microseconds and an explicit UTC offset.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

BRONZE_COLUMNS = (
    ["source_file", "line_number"] + EVENT_COLUMNS + ["_rescued_data", "processing_time", "event_date"]
)


def delivery_folder(source_file: Column | str) -> Column:
    """The folder of a landing file: its path before the last slash, empty without one."""
    return F.regexp_extract(source_file, r"(?s)^(.*)/", 1)


def parse_object(line: Column) -> Column:
    """The line as ``map<string, variant>``; NULL unless the line is one JSON object.

    The parser stops at the end of the first value, so the line is read as the only element of an
    array and as the only field of an object: text after the object breaks at least one of them.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    elements = F.from_json(F.concat(F.lit("["), line, F.lit("]")), "array<map<string,variant>>", strict)
    field = F.from_json(F.concat(F.lit('{"v":'), line, F.lit("}")), "map<string,variant>", strict)
    return F.when((F.size(elements) == 1) & (F.size(field) == 1), F.try_element_at(elements, F.lit(1)))


def json_kind(value: Column) -> Column:
    """JSON kind of a variant: string, integer, number, boolean, object, array or null."""
    schema = F.schema_of_variant(value)
    return (
        F.when(schema.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("integer"))
        .when(schema.startswith("DECIMAL") | schema.isin("DOUBLE", "FLOAT"), F.lit("number"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema == "VOID", F.lit("null"))
        .otherwise(F.lit("string"))
    )


def infer_json_schema(lines: DataFrame) -> DataFrame:
    """Per top-level field of the object lines: the narrowest type covering its values.

    BIGINT if every non-null value is an integer; DOUBLE if all are numbers and some are
    not integers; BOOLEAN or STRUCT if all are booleans or objects; STRING otherwise,
    including mixed kinds, arrays and all-null fields.
    """
    objects = lines.select(parse_object(F.col("line")).alias("m")).where(F.col("m").isNotNull())
    fields = objects.select(F.explode("m").alias("field_name", "value")).select(
        "field_name", json_kind(F.col("value")).alias("kind")
    )
    counts = fields.groupBy("field_name").agg(
        F.count(F.lit(1)).alias("present_lines"),
        F.count_if(F.col("kind") == "null").alias("null_lines"),
        F.count_if(F.col("kind") == "integer").alias("integers"),
        F.count_if(F.col("kind") == "number").alias("numbers"),
        F.count_if(F.col("kind") == "boolean").alias("booleans"),
        F.count_if(F.col("kind") == "object").alias("objects"),
    )
    non_null = F.col("present_lines") - F.col("null_lines")
    json_type = (
        F.when(non_null == 0, F.lit("STRING"))
        .when(F.col("integers") == non_null, F.lit("BIGINT"))
        .when(F.col("integers") + F.col("numbers") == non_null, F.lit("DOUBLE"))
        .when(F.col("booleans") == non_null, F.lit("BOOLEAN"))
        .when(F.col("objects") == non_null, F.lit("STRUCT"))
        .otherwise(F.lit("STRING"))
    )
    return counts.select(
        "field_name",
        json_type.alias("json_type"),
        F.col("present_lines").cast("bigint"),
        F.col("null_lines").cast("bigint"),
    )


def _typed_value(name: str, raw: Column, kind: Column) -> Column:
    if name in TEXT_FIELDS:
        return F.when(kind == "string", raw.cast("string"))
    if name == "quantity":
        return F.when(kind == "integer", raw.try_cast("bigint"))
    if name in NUMBER_FIELDS:
        return F.when(kind.isin("integer", "number"), F.to_json(raw).try_cast("double"))
    text = raw.cast("string")
    zoned = F.when(text.rlike(ZONE_SUFFIX), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when((kind == "string") & text.rlike(TIMESTAMP_PATTERN), zoned.try_cast("timestamp"))


def _typed_fields(parsed: DataFrame) -> DataFrame:
    """Append each event field as its type and, as `_rescue_<field>`, whether its value does not fit."""
    typed, rescue = [], []
    for name in EVENT_COLUMNS:
        raw = F.try_element_at(F.col("m"), F.lit(name))
        kind = json_kind(raw)
        value = _typed_value(name, raw, kind)
        typed.append(value.alias(name))
        rescue.append((raw.isNotNull() & (kind != "null") & value.isNull()).alias(f"_rescue_{name}"))
    return parsed.select("*", *typed, *rescue)


def _is_rescued(field: Column) -> Column:
    """Whether the value of a named field is rescued: unknown fields always are."""
    decision = F
    for name in EVENT_COLUMNS:
        decision = decision.when(field == F.lit(name), F.col(f"_rescue_{name}"))
    return decision.otherwise(F.lit(True))


def delivery_schema_check(lines: DataFrame) -> DataFrame:
    """Per delivery folder, the fields that are missing, unexpected or wrongly typed, with the lines affected.

    Only lines that are JSON objects count. A delivery without any misses all expected fields.
    """
    parsed = lines.select(delivery_folder("source_file").alias("delivery"), parse_object(F.col("line")).alias("m"))
    # Each line also gives a row without a field name, which counts the delivery's objects.
    names = F.concat(F.array(F.lit(None).cast("string")), F.coalesce(F.map_keys("m"), F.array().cast("array<string>")))
    counts = (
        _typed_fields(parsed)
        .select("*", F.explode(names).alias("field_name"))
        .groupBy("delivery", "field_name")
        .agg(F.count("m").alias("objects"), F.count_if(_is_rescued(F.col("field_name"))).alias("rescued"))
    )
    expected = F.col("field_name").isin(EVENT_COLUMNS)
    departing = counts.where("field_name is not null and rescued > 0").select(
        "delivery", "field_name", F.when(expected, "mistyped").otherwise("unexpected").alias("problem"), F.col("rescued").alias("affected_lines")
    )
    wanted = counts.where("field_name is null").select(
        "delivery", F.explode(F.array(*map(F.lit, EVENT_COLUMNS))).alias("field_name"), F.lit("missing").alias("problem"), F.col("objects").alias("affected_lines")
    )
    return departing.unionByName(wanted.join(counts.select("delivery", "field_name"), ["delivery", "field_name"], "left_anti").select(*departing.columns))


def parse_landing_lines(lines: DataFrame, processing_time: Column | None = None, **more: Column) -> DataFrame:
    """Typed bronze rows from raw landing lines, rescuing what does not fit.

    Blank lines are skipped; repeated lines stay. A wrongly typed or malformed value gives
    NULL and is rescued with its original JSON value, as is every unknown field; a line that
    is not a JSON object gives all fields NULL and ``{"_line": <raw line>}``. Further columns may
    read the parsed object, ``m``.
    """
    ingest_time = processing_time if processing_time is not None else F.current_timestamp()
    present = lines.where(strip_white_space(F.col("line")) != "")
    parsed = present.withColumn("m", parse_object(F.col("line")))
    with_values = _typed_fields(parsed)
    rescued = F.map_filter(F.col("m"), lambda field, _value: _is_rescued(field))
    rescued_json = (
        F.when(F.col("m").isNull(), F.to_json(F.struct(F.col("line").alias("_line"))))
        .when(F.size(rescued) > 0, F.to_json(rescued))
    )
    return with_values.select(
        "source_file",
        "line_number",
        *EVENT_COLUMNS,
        rescued_json.alias("_rescued_data"),
        ingest_time.alias("processing_time"),
        utc_date("event_timestamp").alias("event_date"),
        *[column.alias(name) for name, column in more.items()],
    )


def json_files(spark: SparkSession, folder: str) -> DataFrame:
    """All files of a landing folder and the folders below it: source_file (the name rows get) and path. None is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select(F.col("_metadata.file_path").alias("source_file"), "path")


def read_json_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Order events of raw JSON files: the ten fields, ``_rescued_data``, the file and its modification time.

    Every line is rescued as in ``parse_landing_lines``. The time a file was last written counts
    as its arrival.
    """
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.lit(None).cast("bigint").alias("line_number"),
        F.col("value").alias("line"),
    )
    events = parse_landing_lines(lines, F.col("arrived_at"))
    return events.select(*EVENT_COLUMNS, "_rescued_data", "source_file", F.col("processing_time").alias("arrived_at"))


def write_json_lines(events: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the ten event fields as JSON lines; timestamps as ISO-8601 text in UTC."""
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be overwrite or append, not {mode!r}")
    (
        events.select(*EVENT_COLUMNS)
        .write.mode(mode)
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .option("timeZone", "UTC")
        .option("ignoreNullFields", "true")
        .json(path)
    )


def read_json_events(spark, path: str) -> DataFrame:
    """Read JSON order events back with the fixed schema."""
    return (
        spark.read.schema(EVENT_SCHEMA)
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .option("timeZone", "UTC")
        .option("mode", "PERMISSIVE")
        .json(path)
    )
