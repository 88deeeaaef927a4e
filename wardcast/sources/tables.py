"""Schemas and batch and streaming readers for the study tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from wardcast.functions.columns import (
    FEATURE_PREFIX,
    get_feature_columns,
    assemble_vector,
)
from wardcast.operators.splitting import TRAIN, Sites, filter_split
from wardcast.runtime import ship_package
from wardcast.sources.storage import is_directory

# Admission features, grouped by type and listed in the field order of a delivered record.
CONTINUOUS_FEATURES = """
    age height weight heart_rate resp_rate systolic diastolic temperature spo2 injury_score
    hours_to_arrival wbc neutrophils lymphocytes rbc hemoglobin hematocrit platelets mpv pt aptt
    inr thrombin_time fibrinogen d_dimer fdp sodium potassium chloride calcium glucose urea
    creatinine albumin bilirubin alt ast ph lactate base_excess crp troponin antithrombin
    protein_c homocysteine
""".split()
ORDINAL_FEATURES = """
    male smoker hypertension diabetes cancer blood_thinner transfusion adult shock_grade
    asa_class triage_level fracture_count pain_score
""".split()
CATEGORICAL_FEATURES = ["blood_group", "injury_cause"]

# Lab panel features, in the order that saved models expect.
PANEL_MEASUREMENTS = """
    age heart_rate systolic temperature platelets hemoglobin hematocrit fibrinogen d_dimer aptt
    inr calcium lactate male transfusion adult
""".split()


def _fields(
    data_type: DataType, names: list[str], prefix: str = ""
) -> list[StructField]:
    return [StructField(prefix + name, data_type) for name in names]


ADMISSIONS_SCHEMA = StructType(
    _fields(LongType(), ["row_id", "ward_id"])
    + _fields(IntegerType(), ["source"])
    + _fields(DateType(), ["admitted_on"])
    + _fields(IntegerType(), ["label"])
    + _fields(DoubleType(), CONTINUOUS_FEATURES, FEATURE_PREFIX)
    + _fields(IntegerType(), ORDINAL_FEATURES, FEATURE_PREFIX)
    + _fields(StringType(), CATEGORICAL_FEATURES, FEATURE_PREFIX)
    + _fields(StringType(), ["note"])
)
EXPORT_LINES_SCHEMA = StructType(
    _fields(LongType(), ["line_id"])
    + _fields(StringType(), ["file_name"])
    + _fields(IntegerType(), ["line_no"])
    + _fields(TimestampNTZType(), ["exported_at"])
    + _fields(StringType(), ["line_text"])
)
DELIVERY_FILES_SCHEMA = StructType(
    _fields(LongType(), ["file_id"])
    + _fields(StringType(), ["file_name", "encoding"])
    + _fields(BinaryType(), ["content"])
)
LAB_PANELS_SCHEMA = StructType(
    _fields(LongType(), ["panel_id"])
    + _fields(IntegerType(), ["source"])
    + _fields(StringType(), ["split"])
    + _fields(IntegerType(), ["label"])
    + _fields(DoubleType(), PANEL_MEASUREMENTS, FEATURE_PREFIX)
)
RISK_SCORES_SCHEMA = StructType(
    _fields(LongType(), ["score_id"])
    + _fields(StringType(), ["model", "split"])
    + _fields(LongType(), ["case_id", "ward_id"])
    + _fields(IntegerType(), ["label"])
    + _fields(DoubleType(), ["score"])
    + _fields(IntegerType(), ["prediction"])
    + _fields(TimestampNTZType(), ["scored_at"])
)
SCHEMAS = {
    "admissions": ADMISSIONS_SCHEMA,
    "export_lines": EXPORT_LINES_SCHEMA,
    "delivery_files": DELIVERY_FILES_SCHEMA,
    "lab_panels": LAB_PANELS_SCHEMA,
    "risk_scores": RISK_SCORES_SCHEMA,
}
STUDY_COLUMNS = ["source", "label"] + [
    FEATURE_PREFIX + name
    for name in CONTINUOUS_FEATURES + ORDINAL_FEATURES + CATEGORICAL_FEATURES
]
PANEL_FEATURES = [FEATURE_PREFIX + name for name in PANEL_MEASUREMENTS]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) using its declared schema."""
    ship_package(spark)
    return spark.read.load(f"{data_dir}/{name}.parquet", "parquet", SCHEMAS.get(name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a stream of its existing and newly arriving files."""
    ship_package(spark)
    path = f"{data_dir}/{name}.parquet"
    # The file source only accepts directories and globs, so match a single file with a glob.
    source_path = (
        path if is_directory(spark, path) else f"{data_dir}/{{{name}.parquet}}"
    )
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(source_path)


def read_study_admissions(
    spark: SparkSession, data_dir: str, sites: Sites = Sites()
) -> DataFrame:
    """Read the admissions table, filtered to the study sites."""
    return read_table(spark, data_dir, "admissions").filter(sites.in_study())


def to_model_input(panels_df: DataFrame) -> DataFrame:
    """Convert lab panels to model input, with a ``row_id`` and a single ``features`` array."""
    features = assemble_vector(get_feature_columns(panels_df)).alias("features")
    return panels_df.select(
        col("panel_id").alias("row_id"), "source", "split", "label", features
    )


def read_panel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all lab panels as model input."""
    return to_model_input(read_table(spark, data_dir, "lab_panels"))


def read_train_panel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lab panels in the training split as model input."""
    return filter_split(read_panel_features(spark, data_dir), TRAIN)
