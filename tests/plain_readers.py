"""Row-by-row reference parsers for HTML pages and CSV records, built on the standard library."""

import csv
import io
import math
import re
from decimal import Decimal
from html.parser import HTMLParser
from itertools import groupby
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq


class _AnchorParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.links = []

    def handle_starttag(self, tag, attrs):
        if tag == "a" and "href" in dict(attrs):
            self.links.append(dict(attrs)["href"] or "")


def page_links(pages: list[dict]) -> list[tuple]:
    links = []
    for page in pages:
        parser = _AnchorParser()
        parser.feed(page["html"] or "")
        links += [(page["page_id"], pos, link) for pos, link in enumerate(parser.links)]
    return sorted(links)


def parse_link(link: str) -> tuple:
    """Parse a link into (country, state, city, file type)."""
    file_type = re.search(r"\w*$", link.split(".csv")[0])[0] if ".csv" in link else None
    return (*(link.split("/") + [None] * 6)[3:6], file_type or None)


def build_catalog(pages: list[dict]) -> list[tuple]:
    return [(*row, *parse_link(row[2])) for row in page_links(pages) if "csv" in row[2]]


def resolve_sources(pages: list[dict]) -> list[tuple]:
    first_links = {
        (city, file_type): link
        for _, _, link, _, _, city, file_type in reversed(build_catalog(pages))
    }
    cities = {city for city, _ in first_links if city is not None}
    sources = [
        (city, first_links.get((city, "listings")), first_links.get((city, "calendar")))
        for city in cities
    ]
    return sorted(row for row in sources if None not in row)


def split_file_records(content: str) -> list[str]:
    """Split newline-terminated CSV content into records, continuing past truncated fields."""
    field_pattern = r'"(?:[^"\n]|"")*+"[^,\n]*|"(?:[^"]|"")*+"(?=[,\n])|"[^\n]*|[^,\n]*'
    return re.findall(rf"((?>{field_pattern})(?:,(?>{field_pattern}))*)\n", content)


def _parse_integer(text: str) -> int:
    if (
        not Decimal(text).is_finite()
        or Decimal(text) != Decimal(text).to_integral_value()
    ):
        raise ValueError(text)
    return int(Decimal(text))


def _parse_fields(record: str) -> list[str] | None:
    """Return the record's fields, or None if an unclosed quote consumes the sentinel line."""
    parsed = list(csv.reader(io.StringIO(record + "\nnext", newline="")))
    return parsed[0] if parsed[-1] == ["next"] else None
