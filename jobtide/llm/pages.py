"""HTML and URL parsing for web pages, using built-in expressions. All functions return null for null input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Comments, scripts, styles and site-wide boilerplate, each up to its closing delimiter or the end of the page.
BOILERPLATE_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer|aside)(?=[\s>]).*?(?:</\1\s*>|\z)"
TAG_OR_ENTITY_PATTERN = r"<[^<>]*>|&#?\w{1,10};"
HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z][\w-]*)"""
META_LANGUAGE_PATTERN = r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z][\w-]*)"""
HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
# The last two labels of a host, or three under a country-code second-level domain, as in example.co.uk.
REGISTERED_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]+\.(?:(?:co|com|org|net|gov|edu|ac)\.[a-z]{2}|[^.]+))$"
)


def extract_visible_text(html: Column) -> Column:
    """Return the page text, replacing boilerplate, tags and character entities with spaces."""
    return F.regexp_replace(
        F.regexp_replace(html, BOILERPLATE_PATTERN, " "), TAG_OR_ENTITY_PATTERN, " "
    )


def extract_declared_language(html: Column) -> Column:
    """Return the root element's language tag, falling back to a content-language meta tag."""
    tags = (
        F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
        for pattern in (HTML_LANG_PATTERN, META_LANGUAGE_PATTERN)
    )
    return F.coalesce(*tags)


def extract_host(url: Column) -> Column:
    """Return the lowercased host, without user info, port or trailing dot."""
    return F.rtrim(F.lower(F.regexp_extract(url, HOST_PATTERN, 1)), F.lit("."))


def extract_registered_domain(host: Column) -> Column:
    """Return the host's registered domain. A host without dots is returned unchanged."""
    return F.coalesce(
        F.nullif(F.regexp_extract(host, REGISTERED_DOMAIN_PATTERN, 1), F.lit("")), host
    )


def extract_tld(host: Column) -> Column:
    """Return the host's top-level domain, or an empty string for a host without dots."""
    return F.regexp_extract(host, r"\.([^.]+)$", 1)
