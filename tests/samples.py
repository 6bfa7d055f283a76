"""Sample data shared across test modules. All places, people and addresses are fictional."""

import json

from tests.support import utc

PLACES = [
    ("Arvenia", "country", "Arvenia"),
    ("Belmara", "country", "Belmara"),
    ("New Belmara", "country", "New Belmara"),
    ("Ésk", "region", "Arvenia"),
    ("Port Lune", "city", "Arvenia"),
    ("Port Lune", "city", "Arvenia"),
    ("Port", "city", "Belmara"),
    ("Lune", "city", "Belmara"),
    ("Twin", "city", "Belmara"),
    ("Twin", "city", "Arvenia"),
    ("A name of five words", "city", "Arvenia"),
    ("???", "city", "Arvenia"),
]
RANGES = [
    (1, "192.0.2.0", "192.0.2.255", "Arvenia", "Twin", 1.0, 2.0, 64500, "Arv Net"),
    (2, "2001:db8::", "2001:db8::ffff", "Belmara", None, None, None, 64501, None),
    (3, "10.0.0.0", "10.0.0.255", "Belmara", "Lune", 3.0, 4.0, 64502, "Inside"),
]
AGENT_RULES = [
    (2, "browser", "Lark/", "Lark"),
    (1, "browser", "Lark Mini/", "Lark Mini"),
    (3, "browser", "x.", "Dotted"),
    (4, "os", "Fern ", "Fern"),
]
RAW_HEADER = ",".join(f"column_{index}" for index in range(26))


def make_raw_record(unit_id, text, count="", location=""):
    fields = {
        0: unit_id,
        19: '"' + text.replace('"', '""') + '"',
        21: count,
        24: location,
    }
    return ",".join(fields.get(index, "") for index in range(26))


def make_message(offset, unit_id, ts="2024-03-01", **fields):
    return offset, utc(ts), json.dumps({"_unit_id": unit_id, **fields})


def make_log_line(
    address="192.0.2.1",
    time="07/Mar/2024:09:05:01 -0500",
    rest='"GET / HTTP/1.1" 200 5',
):
    return f"{address} - - [{time}] {rest}"
