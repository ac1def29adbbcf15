"""Parts of web addresses, and the text lines of pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
#: Second-level names that belong to the suffix under a country's domain.
_SUFFIX = r"((?:^|\.)(?:co|com|net|org|ac|edu|gov)\.[a-z]{2}|(?:^|\.)[^.]+)$"

_HIDDEN = r"(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>|<head\b.*?</head\s*>"
_BREAK = r"(?i)</?(?:p|div|br|li|ul|ol|h[1-6]|tr|td|table|nav|header|footer|article|section|main|body|html)\b[^>]*>"


def url_host(url: str = "url") -> Column:
    """What follows the first ``://``, up to the path, query or fragment, with
    A-Z lower-cased; empty for NULL and for addresses without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), _ADDRESS, 1), UPPER, LOWER)


def url_path(url: str = "url") -> Column:
    """What follows the host, up to the query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _ADDRESS, 2)


def host_suffix(host: str) -> Column:
    """``org`` of ``www.example.org``, ``co.uk`` of ``www.example.co.uk``."""
    return F.ltrim(F.regexp_extract(host, _SUFFIX, 1), F.lit("."))


def registered_domain(host: str) -> Column:
    """The suffix and the name in front of it; the host itself if there is none."""
    labels = F.size(F.split(host_suffix(host), r"\.")) + 1
    return F.call_function("substring_index", F.col(host), F.lit("."), -labels)


def page_lines(html: str = "html") -> Column:
    """The visible lines of a page: text between block tags, without other
    tags, white space at the ends and empty lines.  NULL has none."""
    text = F.regexp_replace(F.coalesce(html, F.lit("")), _HIDDEN, " ")
    text = F.regexp_replace(F.regexp_replace(text, _BREAK, "\n"), "<[^>]*>", "")
    for entity, char in (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(char))
    return F.filter(F.split(F.trim(text), r"\s*\n\s*"), lambda line: line != "")
