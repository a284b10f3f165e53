"""Read the central exports, each stored as ``<name>.parquet`` in a single directory."""

from pyspark.sql import DataFrame, SparkSession

from deedflow.storage.paths import child, escape_glob

# Source schemas of the exports. Streaming reads require an explicit schema.
SCHEMAS = {
    "agent_export": """row_no BIGINT, id_conseiller BIGINT, mail STRING, departement STRING, date_entree STRING,
        date_sortie STRING, sexe STRING, age STRING, received_at TIMESTAMP_NTZ""",
    "deal_export": """row_no BIGINT, transaction_id BIGINT, id_conseiller BIGINT, id_mandat BIGINT,
        date_compromis STRING, date_acte STRING, honoraires_ht STRING, commentaire STRING, received_at TIMESTAMP_NTZ""",
    "mandate_export": """id_mandat BIGINT, id_conseiller BIGINT, date_mandat STRING, type_mandat STRING,
        received_at TIMESTAMP_NTZ""",
    "raw_files": "file_id BIGINT, origin STRING, path STRING, modified_at TIMESTAMP_NTZ, content BINARY",
    "market_pages": "page_id BIGINT, url STRING, fetched_at TIMESTAMP_NTZ, http_status INT, html STRING",
}


def export_path(data_dir: str, name: str) -> str:
    return child(data_dir, f"{name}.parquet")


def read_export(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an export with its stored schema, so the alias map can resolve the actual column names."""
    return spark.read.parquet(escape_glob(export_path(data_dir, name)))
