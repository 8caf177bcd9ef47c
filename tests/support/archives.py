"""Helpers for writing and reading 7z archives with Apache Commons Compress, which ships with Spark."""

import hashlib
import re
import unicodedata
from datetime import date
from tempfile import NamedTemporaryFile

from py4j.protocol import Py4JJavaError


def _sevenz(spark):
    return spark._jvm.org.apache.commons.compress.archivers.sevenz


def build_archive(
    spark, members: dict[str, bytes | None], method: str = "LZMA2"
) -> bytes:
    """Build a 7z archive from `members`. A member whose content is None becomes a directory."""
    with NamedTemporaryFile() as file:
        archive = _sevenz(spark).SevenZOutputFile(spark._jvm.java.io.File(file.name))
        archive.setContentCompression(getattr(_sevenz(spark).SevenZMethod, method))
        for name, content in members.items():
            entry = _sevenz(spark).SevenZArchiveEntry()
            entry.setName(name)
            entry.setDirectory(content is None)
            archive.putArchiveEntry(entry)
            if content:
                archive.write(content)
            archive.closeArchiveEntry()
        archive.close()
        return file.read()


def unpack(spark, content: bytes) -> dict[str, bytes] | None:
    """Return the archive's file contents by name, or None if it is unreadable."""
    members = {}
    channel = spark._jvm.org.apache.commons.compress.utils.SeekableInMemoryByteChannel(
        content
    )
    try:
        archive = _sevenz(spark).SevenZFile(channel)
        while entry := archive.getNextEntry():
            if not entry.isDirectory():
                stream = archive.getInputStream(entry)
                members[entry.getName()] = bytes(
                    spark._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
                )
    except Py4JJavaError:
        return None
    return members


def member_rows(path: str, members: dict[str, bytes] | None) -> list[tuple]:
    if members is None:
        return [(path, "", "unreadable", None, None)]
    return [
        (path, name, "ok", len(content), hashlib.sha256(content).hexdigest())
        for name, content in members.items()
    ]


def is_monthly_archive(path: str) -> bool:
    return bool(
        re.fullmatch(
            r"(legacy/201\d/|current/202[0-3]/[^/]+/[^/]*MOV)[^/]*\.7[zZ]", path
        )
    )


def archived_movements(
    path: str, members: dict[str, bytes] | None
) -> list[tuple[date | None, bool]]:
    """Return a (month, is_hire) tuple for each record in an archive."""
    is_legacy = path.startswith("legacy/")
    movements = []
    for name, content in (members or {}).items():
        header, *lines = re.split(
            r"\r?\n", content.decode("latin-1" if is_legacy else "utf-8-sig", "replace")
        )
        columns = (
            unicodedata.normalize("NFD", header)
            .encode("ascii", "ignore")
            .decode()
            .lower()
            .split(";")
        )
        for line in filter(None, lines if name.endswith(".txt") else ()):
            record = dict(zip(columns, line.split(";")))
            if is_legacy:
                month, sign = (
                    _normalize_integer_text(record.get(field, ""))
                    for field in ("competencia declarada", "saldo mov")
                )
            else:
                month = record.get("competenciamov", "")
                sign = record.get("saldomovimentacao")
            month_match = re.fullmatch(r"[1-9][0-9]{3}(0[1-9]|1[0-2])", month)
            movements.append(
                (
                    date(int(month[:4]), int(month[4:]), 1) if month_match else None,
                    sign == "1",
                )
            )
    return movements


def _normalize_integer_text(text: str) -> str:
    return str(int(text)) if re.fullmatch(r" *[+-]?[0-9]+ *", text) else ""
