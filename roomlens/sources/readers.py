"""Readers for a market's raw files and for previous stages' outputs."""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from roomlens.functions.text import MISSING_TOKENS
from roomlens.session import materialise
from roomlens.sources.schemas import BOUNDARIES, REVIEWS

try:
    from py4j.protocol import Py4JJavaError
except ImportError:
    Py4JJavaError = RuntimeError

#: Spark's names for files that are missing or damaged.
UNREADABLE_FILE = ("[PATH_NOT_FOUND]", "[UNABLE_TO_INFER_SCHEMA]", "[FAILED_READ_FILE.")
#: Causes for which a sound file cannot be read either.
NOT_THE_FILE = ("OutOfMemoryError", "ConnectException", "SocketTimeoutException", "UnknownHostException", "No space left on device")


def _format_of(uri: str, fmt: str | None) -> str:
    if fmt:
        return fmt
    lowered = uri.lower()
    if lowered.endswith((".csv", ".csv.gz", ".csv.bz2", ".csv.zst")):
        return "csv"
    if lowered.endswith((".json", ".geojson")):
        return "json"
    return "parquet"


def read_raw(spark: SparkSession, uri: str, fmt: str | None = None) -> DataFrame:
    """A file as stored: Parquet with its own types, CSV as headed text.

    CSV is read with quoted line breaks and doubled quotes, keeping outer
    white space. A gzip CSV is a single task; land it as Parquet once when it
    is read repeatedly.
    """
    kind = _format_of(uri, fmt)
    if kind == "csv":
        return (
            spark.read.option("header", True)
            .option("multiLine", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("mode", "PERMISSIVE")
            .csv(uri)
        )
    return spark.read.format(kind).load(uri)


def modified_at(spark: SparkSession, uri: str) -> int:
    """When a file or folder was last modified, in milliseconds."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(uri)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.getFileStatus(path).getModificationTime()


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def bind_schema(df: DataFrame, schema: StructType, null_tokens: bool = True) -> DataFrame:
    """Bind declared columns to the frame's columns by name and cast them.

    Declared columns absent from the input are left out rather than failing,
    so partial extracts still load. Text columns equal to a missing-value
    token become null, and numbers read from text become null when they do
    not parse. The projection is sent as one list of SQL expressions, which
    keeps plan building cheap for wide tables.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    tokens = ", ".join(_sql_text(t) for t in MISSING_TOKENS)
    exprs = []
    for field in schema.fields:
        if field.name not in present:
            continue
        c = _quoted(field.name)
        source_type = present[field.name]
        expr = c
        if null_tokens and isinstance(source_type, StringType):
            expr = f"CASE WHEN {c} IN ({tokens}) THEN NULL ELSE {c} END"
        if source_type != field.dataType:
            expr = f"try_cast({expr} AS {field.dataType.simpleString()})"
        exprs.append(f"{expr} AS {c}")
    return df.selectExpr(*exprs)


def read_declared(
    spark: SparkSession,
    uri: str,
    schema: StructType,
    fmt: str | None = None,
    null_tokens: bool = True,
) -> DataFrame:
    """Read a raw file and bind it to its declared schema by column name."""
    return bind_schema(read_raw(spark, uri, fmt), schema, null_tokens)


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def is_unreadable_file(error: Exception) -> bool:
    """Whether a job failed because a file that it reads is missing or damaged."""
    said = str(error)
    return any(name in said for name in UNREADABLE_FILE) and not any(name in said for name in NOT_THE_FILE)


def read_reviews_or_empty(spark: SparkSession, uri: str, fmt: str | None = None) -> DataFrame:
    """Reviews bound to their five loaded columns, or an empty typed table
    when the file is missing or damaged. All other failures are raised.

    A file can be damaged anywhere, so the loaded columns are read through
    once and kept in the shared checkpoint folder, which later steps read.
    """
    try:
        return materialise(read_declared(spark, uri, REVIEWS, fmt))
    except (PySparkException, Py4JJavaError) as error:
        if not is_unreadable_file(error):
            raise
        return empty_frame(spark, REVIEWS)


_MULTI_POLYGON = StructType([
    StructField("type", StringType()),
    StructField("coordinates", ArrayType(ArrayType(ArrayType(ArrayType(DoubleType()))))),
])
_POLYGON = StructType([
    StructField("type", StringType()),
    StructField("coordinates", ArrayType(ArrayType(ArrayType(DoubleType())))),
])


def read_boundaries(spark: SparkSession, uri: str, fmt: str | None = None) -> DataFrame:
    """Neighbourhood boundary features, one row per feature.

    Accepts a table of features (type, neighbourhood, neighbourhood_group,
    geometry as GeoJSON text) or a GeoJSON FeatureCollection file, whose
    features are exploded and whose geometry is kept as GeoJSON text.
    """
    kind = _format_of(uri, fmt)
    if kind == "json":
        raw = spark.read.option("multiLine", True).json(uri)
        features = raw.select(F.explode("features").alias("f"))
        return features.select(
            F.col("f.type").alias("type"),
            F.col("f.properties.neighbourhood").alias("neighbourhood"),
            F.col("f.properties.neighbourhood_group").cast("string").alias("neighbourhood_group"),
            F.to_json(F.col("f.geometry")).alias("geometry"),
        )
    return bind_schema(read_raw(spark, uri, kind), BOUNDARIES, null_tokens=False)


def geometry_polygons(geometry: str = "geometry"):
    """Polygons of a GeoJSON Polygon or MultiPolygon text, as rings of ``[longitude, latitude]``; null for any other text."""
    g = F.col(geometry)
    gtype = F.get_json_object(g, "$.type")
    multi = F.from_json(g, _MULTI_POLYGON).getField("coordinates")
    single = F.from_json(g, _POLYGON).getField("coordinates")
    return F.when(gtype == "MultiPolygon", multi).when(gtype == "Polygon", F.array(single))


def geometry_shape(geometry: str = "geometry"):
    """Columns describing a GeoJSON geometry text: its type, polygon count
    and coordinate pairs over all rings, closing pairs included."""
    polygons = geometry_polygons(geometry)
    rings = F.flatten(polygons)
    n_points = F.aggregate(rings, F.lit(0).cast("bigint"), lambda acc, ring: acc + F.size(ring).cast("bigint"))
    return F.get_json_object(F.col(geometry), "$.type"), F.size(polygons).cast("bigint"), n_points
