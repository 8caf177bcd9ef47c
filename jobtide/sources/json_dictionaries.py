"""Read and write dictionaries stored as JSON documents of the form {domain: {code: label}}.

A documents DataFrame has `file_path` and `json_text`. An entries DataFrame has `file_path`, `domain_name`,
`code_text` and `label_text`; a row with a null code represents a domain that exists but has no codes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.runtime import materialize
from jobtide.sources.files import read_files, write_files
from jobtide.sources.storage import Location

MAX_DOCUMENT_BYTES = 256 << 20
# Matches the _SUCCESS markers and .crc checksum files that Hadoop writes alongside data files.
MARKER_FILE_PATTERN = r"(?:\A|/)(?:_SUCCESS|\.[^/]+\.crc)\z"

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_OBJECT_PATTERN_TEMPLATE = (
    r"\{\s*+(?:" + _STRING_PATTERN + r"\s*+:\s*+%s\s*+,?+\s*+)*+\}"
)
# Validates the structure. The JSON parser alone would coerce numbers and objects to labels and ignore trailing text.
DOCUMENT_PATTERN = (
    r"\A\s*+"
    + _OBJECT_PATTERN_TEMPLATE
    % (_OBJECT_PATTERN_TEMPLATE % f"(?:{_STRING_PATTERN}|null)")
    + r"\s*+\z"
)


def read_documents(spark: SparkSession, folder: Location) -> DataFrame:
    """Read each file in a mapping folder as a document, including hidden files but excluding Hadoop marker files."""
    json_text = F.regexp_replace(
        F.col("file_bytes").cast("string"), r"\A\x{FEFF}", ""
    ).alias("json_text")
    return (
        read_files(spark, folder)
        .filter(~F.col("file_path").rlike(MARKER_FILE_PATTERN))
        .select("file_path", json_text)
    )


def write_documents(documents: DataFrame, folder: Location) -> None:
    """Write each document under `folder`, atomically replacing any existing file at the same path."""
    write_files(
        documents.withColumn("file_bytes", F.col("json_text").cast("binary")), folder
    )


def get_active_document(documents: DataFrame) -> DataFrame:
    """Return the document used for decoding, which is the first in `file_path` order."""
    return documents.orderBy("file_path").limit(1)


def parse_documents(documents: DataFrame) -> DataFrame:
    """Parse documents into entries, skipping malformed documents and keeping the last label for duplicate codes.

    The schema is a map of maps, so domains need not be known in advance and '01' is never coerced to 1.
    """
    domains = F.from_json("json_text", "map<string, map<string, string>>")
    valid_domains = F.when(F.col("json_text").rlike(DOCUMENT_PATTERN), domains)
    return (
        documents.select(
            "file_path",
            F.posexplode(valid_domains).alias("domain_no", "domain_name", "codes"),
        )
        .select(
            "*", F.posexplode_outer("codes").alias("code_no", "code_text", "label_text")
        )
        .groupBy("file_path", "domain_name", "code_text")
        .agg(
            F.max_by("label_text", F.struct("domain_no", "code_no")).alias("label_text")
        )
    )


def render_documents(
    entries: DataFrame, max_bytes: int = MAX_DOCUMENT_BYTES
) -> DataFrame:
    """Serialize entries to one JSON document per `file_path`, with sorted keys. Codes must be unique per domain.

    Each document becomes a single value, so the size of its entries is checked before aggregation. A row with
    a null domain represents a document without domains.
    """
    entries = materialize(entries)
    size = F.sum(F.octet_length(F.concat_ws('": "', "code_text", "label_text")))
    oversized = (
        entries.groupBy("file_path")
        .agg(size.alias("size"))
        .filter(F.col("size") > max_bytes)
        .first()
    )
    if oversized:
        raise ValueError(
            f"{oversized.file_path} would exceed {max_bytes} bytes; keep such codes in a table."
        )
    domains = entries.groupBy("file_path", "domain_name").agg(
        _collect_sorted_map("code_text", "label_text").alias("codes")
    )
    json_text = F.to_json(
        _collect_sorted_map("domain_name", "codes"), {"pretty": "true"}
    )
    return domains.groupBy("file_path").agg(json_text.alias("json_text"))


def _collect_sorted_map(key: str, value: str) -> Column:
    pairs = F.collect_list(F.when(F.col(key).isNotNull(), F.struct(key, value)))
    sorted_pairs = F.array_sort(
        pairs,
        lambda a, b: (a[key] > b[key]).cast("int") - (a[key] < b[key]).cast("int"),
    )
    return F.map_from_entries(sorted_pairs)
