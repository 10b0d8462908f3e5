"""Read folders of CSV files whose headers and encodings drift.

Files of one kind may order, name or leave out columns as they like.  Every
line keeps its own file's header, so columns never swap values, and all files
are one CSV read, however many headers they have.  A file is UTF-8 where all
its bytes are valid UTF-8, else Latin-1: the read takes bytes for characters,
and text is decoded once its whole file has been seen.

A line keeps the file's path within the folder and its place in the file,
counting the header as line 1.  Empty text is null, all other text stays as
written, with case, accents, quotes and padding.  Empty files give no lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"


def _within(spark: SparkSession, folder: str, path: Column) -> Column:
    """What follows the folder in a file's path."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    base = files.makeQualified(place).toUri().getPath().rstrip("/") + "/"
    return F.substr(path, F.locate(base, path) + len(base))


def list_files(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Path within the folder and size of every file that fits the pattern, at any depth; no content is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", pattern).load(folder)
    return files.select(_within(spark, folder, F.col("path")).alias("source_file"), "length")


def read_lines(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Every line below the headers, with ``source_file``, ``line_no``, ``header`` and ``fields`` (arrays of text)."""
    where = {"recursiveFileLookup": True, "pathGlobFilter": pattern}
    commas = F.length("value") - F.length(F.replace("value", F.lit(","), F.lit("")))
    width = (spark.read.options(**where).text(folder).agg(F.max(commas)).first()[0] or 0) + 1
    raw = (spark.read.options(**where, multiLine=True, encoding="ISO-8859-1", escape='"', quote='"')
           .schema(", ".join(f"c{i} string" for i in range(width))).csv(folder))
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    lines = raw.select(_within(spark, folder, path).alias("source_file"), F.monotonically_increasing_id().alias("_at"),
                       F.array(*[f"c{i}" for i in range(width)]).alias("fields"))

    def as_utf8(text: Column) -> Column:
        return F.encode(text, "ISO-8859-1").cast("string")

    # the file's order comes first, so that its lines are sorted once; only the header line is cleaned
    file = Window.partitionBy("source_file")
    lines = lines.withColumn("line_no", F.row_number().over(file.orderBy("_at")))
    lines = lines.withColumn("_utf8", F.min(F.is_valid_utf8(as_utf8(F.array_join("fields", ",")))).over(file))
    lines = lines.withColumn("fields", F.when(F.col("_utf8"), F.transform("fields", as_utf8)).otherwise(F.col("fields")))
    names = F.transform("fields", lambda name: F.trim(F.translate(name, BYTE_ORDER_MARK + '"', "")))
    lines = lines.withColumn("header", F.first(F.when(F.col("line_no") == 1, names)).over(file.orderBy("_at")))
    return lines.where("line_no > 1").select("source_file", "line_no", "header", "fields")


def renamed(header: Column, names: dict[str, str]) -> Column:
    """A header with these names replaced."""
    known = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
    return F.transform(header, lambda name: F.coalesce(known[name], name))


def typed_columns(lines: DataFrame, columns: str) -> DataFrame:
    """Lines with columns such as ``"name string, age int"`` instead of ``header`` and ``fields``; null where a file lacks one.

    Each line's texts are put in the wanted order once, so a column only takes the text at its own place.
    """
    wanted = [column.split() for column in columns.split(", ")]
    names = F.array(*[F.lit(name) for name, _ in wanted])
    found = F.transform(names, lambda name: F.get("fields", F.array_position("header", name).cast("int") - 1))
    lines = lines.withColumn("_texts", F.transform(found, lambda text: F.nullif(text, F.lit(""))))
    out = {}
    for place, (name, kind) in enumerate(wanted):
        out[name] = F.get("_texts", F.lit(place))
        if kind != "string":
            number = F.trim(out[name])
            out[name] = F.coalesce(number.try_cast(kind), number.try_cast("double").try_cast(kind))
    kept = [c for c in lines.columns if c not in ("header", "fields", "_texts")]
    return lines.select(*kept, *[column.alias(name) for name, column in out.items()])
