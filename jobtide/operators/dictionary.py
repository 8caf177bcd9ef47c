"""Code lists, and the two ways of putting their labels on rows."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.functions.common import lookup_literal
from jobtide.functions.text import blank_as_null
from jobtide.runtime import BROADCAST_BYTES, ROW_OVERHEAD_BYTES, materialize
from jobtide.sources.json_dictionaries import get_active_document, parse_documents

MAX_INLINE_CODES = 32
MAX_INLINE_BYTES = 16 << 10


class MissingDomainError(LookupError):
    """A whole code list is absent, which a left join would hide as a column of nulls."""


class DomainSize(NamedTuple):
    codes: int
    size_bytes: int


EMPTY_DOMAIN_SIZE = DomainSize(0, 0)


class Dictionary:
    """Labels by domain and code. Codes match as exact text; unknown and null codes give null.

    `entries` has `domain_name`, `code_text` and `label_text`, with at most one row per domain and code, so
    labelling never adds or removes a row. A null code only shows that its domain exists. Unless the
    dictionary is `strict`, a domain that does not exist is treated as an empty one.
    """

    def __init__(
        self,
        entries: DataFrame,
        broadcast_bytes: int = BROADCAST_BYTES,
        strict: bool = True,
    ):
        self.entries = entries.select("domain_name", "code_text", "label_text")
        self._broadcast_bytes = broadcast_bytes
        self._strict = strict
        self._sizes: dict[str, DomainSize] = {}
        self._literals: dict[str, dict[str, str | None]] = {}

    @classmethod
    def from_sheets(cls, sheet_rows: DataFrame, strict: bool = True) -> "Dictionary":
        """From workbook rows: each sheet is a domain, and the last row of a code wins."""
        return cls(
            deduplicate_codes(sheet_rows).withColumnRenamed(
                "sheet_name", "domain_name"
            ),
            strict=strict,
        )

    @classmethod
    def from_documents(cls, documents: DataFrame) -> "Dictionary":
        """From the JSON document in force among those of a mapping folder."""
        return cls(parse_documents(get_active_document(documents)))

    def require(self, domains: Iterable[str]) -> None:
        """Fail with the names of any `domains` that are absent."""
        missing = [
            domain
            for domain, size in self._measure(domains).items()
            if size == EMPTY_DOMAIN_SIZE
        ]
        if missing and self._strict:
            raise MissingDomainError(
                f"The dictionary has no code list for: {', '.join(missing)}"
            )

    def decode(self, rows: DataFrame, targets: Mapping[str, str]) -> DataFrame:
        """Label a large table without shuffling it. `targets` maps each coded column to its label column.

        A coded column is named after its domain. By its measured size, a domain becomes a literal map, a
        broadcast join, or at worst a sort-merge join whose hot codes adaptive execution splits.
        """
        self.require(targets)
        literals = self._short_lists(targets)
        rows = rows.withColumns(
            {
                targets[domain]: lookup_literal(F.col(domain).cast("string"), labels)
                for domain, labels in literals.items()
            }
        )
        return self.label(
            rows,
            {
                domain: target
                for domain, target in targets.items()
                if domain not in literals
            },
        )

    def label(self, summary: DataFrame, targets: Mapping[str, str]) -> DataFrame:
        """Label rows that are already aggregated, by joins and without running a job first.

        A domain that is absent gives nulls.
        """
        for domain, target in targets.items():
            entries = self._of([domain])
            if size := self._sizes.get(domain):
                entries = entries.hint(
                    "broadcast" if size.size_bytes <= self._broadcast_bytes else "merge"
                )
            summary = _join_labels(summary, entries, domain, target)
        return summary

    def _of(self, domains: Iterable[str]) -> DataFrame:
        return self.entries.filter(F.col("domain_name").isin(list(domains)))

    def _measure(self, domains: Iterable[str]) -> dict[str, DomainSize]:
        domains = list(domains)
        if not self._sizes:
            # From here on the entries are a snapshot, so what is broadcast is what was measured.
            self.entries = materialize(self.entries)
        if unmeasured := {
            domain: EMPTY_DOMAIN_SIZE for domain in domains if domain not in self._sizes
        }:
            entry_bytes = (
                F.octet_length(F.concat_ws("", "code_text", "label_text"))
                + ROW_OVERHEAD_BYTES
            )
            sizes = (
                self._of(unmeasured)
                .groupBy("domain_name")
                .agg(F.count("code_text"), F.sum(entry_bytes))
            )
            self._sizes |= unmeasured | {
                domain: DomainSize(*size) for domain, *size in sizes.collect()
            }
        return {domain: self._sizes[domain] for domain in domains}

    def _short_lists(self, domains: Iterable[str]) -> dict[str, dict[str, str | None]]:
        sizes = self._measure(domains).items()
        short = [
            domain
            for domain, size in sizes
            if size.codes <= MAX_INLINE_CODES and size.size_bytes <= MAX_INLINE_BYTES
        ]
        if fetched := {domain: {} for domain in short if domain not in self._literals}:
            for domain, code, label in sorted(
                self._of(fetched).dropna(subset="code_text").collect()
            ):
                fetched[domain][code] = label
            self._literals |= fetched
        return {domain: self._literals[domain] for domain in short}


def append_labels(
    rows: DataFrame, dictionary: Dictionary, columns: Iterable[str]
) -> DataFrame:
    """Add `<column>_descricao` after the existing columns, for each coded column."""
    targets = {column: f"{column}_descricao" for column in columns}
    return dictionary.decode(rows, targets).select(*rows.columns, *targets.values())


def deduplicate_codes(
    sheet_rows: DataFrame, within: Iterable[str] = ("sheet_name",)
) -> DataFrame:
    """One row per sheet and code: the label of its highest `row_no`, null if blank, and what competed."""
    label = blank_as_null("label_text")
    return sheet_rows.groupBy(*within, "code_text").agg(
        F.max_by(label, "row_no").alias("label_text"),
        F.max("row_no").alias("row_no"),
        F.count("*").alias("versions"),
        F.count_distinct(label).alias("distinct_labels"),
    )


def diff_dictionary_versions(documents: DataFrame) -> DataFrame:
    """The codes that the document in force added, removed or relabelled, against each other document.

    Both versions are keyed by the older document's path, so the comparison is one equi-join.
    """
    in_force = get_active_document(documents)
    older = documents.filter(
        F.col("file_path") != in_force.select("file_path").scalar()
    )
    newer = older.withColumn("json_text", in_force.select("json_text").scalar())

    def side(versions: DataFrame, name: str) -> DataFrame:
        entries = parse_documents(versions).dropna(subset="code_text")
        return entries.withColumnRenamed("label_text", f"{name}_label").withColumn(
            f"in_{name}", F.lit(True)
        )

    key = ["file_path", "domain_name", "code_text"]
    change = (
        F.when(F.col("in_old").isNull(), "added")
        .when(F.col("in_new").isNull(), "removed")
        .when(~F.col("old_label").eqNullSafe(F.col("new_label")), "relabelled")
    )
    return (
        side(older, "old")
        .join(side(newer, "new"), key, "full")
        .select(*key, change.alias("change_kind"), "old_label", "new_label")
        .dropna(subset="change_kind")
    )


def _join_labels(
    rows: DataFrame, entries: DataFrame, column: str, target: str
) -> DataFrame:
    labels = entries.select(
        F.col("code_text").alias("_code"), F.col("label_text").alias("_label")
    )
    joined = rows.join(labels, F.col(column).cast("string") == F.col("_code"), "left")
    return joined.withColumn(target, F.col("_label")).drop("_code", "_label")
