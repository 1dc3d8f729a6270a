"""A plain reading of all export files with Python's csv module, for tests to compare with."""

import csv
import io
import re
from collections import Counter, defaultdict
from quayside.spec import LANDING_COLUMNS


def plain_name(stem):
    name = re.sub(r"\W+", "_", stem).strip("_").lower() or "col"
    return "_" + name if name[0].isdigit() else name


def plain_mapping(f):
    """``(position, column_name, landing_column, matched_by)`` of a file."""
    declared, out = LANDING_COLUMNS.get(f["table"], []), []
    for i, name in enumerate(f["header"]):
        if name in declared:
            out.append((i + 1, name, name, "name"))
        elif i < len(declared) and declared[i] not in f["header"]:
            out.append((i + 1, name, declared[i], "position"))
        else:
            out.append((i + 1, name, None, "extra"))
    used = {row[2] for row in out}
    return out + [(None, None, name, "missing") for name in declared if name not in used]


def declared_cells(f, fields):
    places = {landing: position - 1 for position, _, landing, _ in plain_mapping(f) if position and landing}
    values = [fields[places[c]] if c in places else None for c in LANDING_COLUMNS[f["table"]]]
    return tuple(None if v in ("", "NULL") else v for v in values)


def replaced_tables(files):
    """For each folder and table its loaded deliveries in order: ``(arrived_at, Counter of records)``."""
    out = defaultdict(list)
    for f in sorted(files, key=lambda f: f["at"]):
        if f["source"] == "deliveries" and f["status"] == "loaded" and f["table"] in LANDING_COLUMNS:
            out[f["folder"], f["table"]].append((f["at"], Counter(declared_cells(f, fields) for _, fields in f["good"])))
    return out
