"""Property test: parsing randomly generated CSV files (made-up text for the
test) gives back exactly the rows that were written, at the physical line
where each record starts, and agrees with Python's csv module on values."""

import csv
import datetime as dt
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quayside.sources import csv_lines as cl

ALPHABET = st.sampled_from(list('ab ,"\r\nçé\t1'))
VALUE = st.text(ALPHABET, max_size=8)


def render(value, force_quote):
    if force_quote or any(ch in value for ch in ',"\r\n') or value == "":
        return '"' + value.replace('"', '""') + '"'
    return value


@st.composite
def csv_file(draw):
    """(file text, header, [(start line, values)]) with None for a bare empty field."""
    n_cols = draw(st.integers(1, 4))
    rows = draw(st.lists(st.lists(VALUE, min_size=n_cols, max_size=n_cols), min_size=0,
                         max_size=6))
    quote_all = draw(st.booleans())
    end = "\r\n" if draw(st.booleans()) else "\n"
    header = [f"c{i}" for i in range(n_cols)]
    text = ("﻿" if draw(st.booleans()) else "") + ",".join(render(h, quote_all) for h in header)
    expected = []
    for r in rows:
        text += end
        start = text.count("\n") + 1
        fields, values = [], []
        for v in r:
            # A lone bare empty field would be an empty line, which has no fields.
            bare = v == "" and not quote_all and n_cols > 1 and draw(st.booleans())
            fields.append("" if bare else render(v, quote_all))
            values.append(None if bare else v)
        text += ",".join(fields)
        expected.append((start, values))
    return text + end, header, expected


def to_lines(path, text):
    parts = text.split("\n")[:-1]
    return [(path, i + 1, line, dt.datetime(2024, 1, 1)) for i, line in enumerate(parts)]


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(csv_file(), min_size=1, max_size=6), st.integers(1, 4))
def test_parser_returns_written_rows(spark, files, chunk):
    rows = []
    for i, (text, _, _) in enumerate(files):
        rows += to_lines(f"inbox/b/f{i}.csv", text)
    lines = spark.createDataFrame(rows, "file_path string, line_no long, line string, "
                                        "arrived_at timestamp_ntz")
    headers, data = cl.parse_lines(lines, chunk_lines=chunk)
    got = {(r.file_path, r.line_no): list(r.fields) for r in data.collect()}
    got_h = {r.file_path: list(r.raw_names) for r in headers.collect()}
    for i, (text, header, expected) in enumerate(files):
        path = f"inbox/b/f{i}.csv"
        assert got_h[path] == header
        assert {k: v for k, v in got.items() if k[0] == path} == \
            {(path, start): values for start, values in expected}
        body = text[1:] if text.startswith("﻿") else text
        py = list(csv.reader(io.StringIO(body, newline="")))[1:]
        assert py == [["" if v is None else v for v in values] for _, values in expected]
