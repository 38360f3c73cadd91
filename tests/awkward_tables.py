"""Small input tables covering edge cases: ties, nulls, duplicates and unusual text.

All data is synthetic, including the deliberately malformed lines and labels.
"""

import json
import random
from datetime import datetime, timedelta

from tests.helpers import HISTORY_YEARS, INF, NAN, as_lines

COUNTRIES = [f"Land {number:02d}" for number in range(14)] + [
    "Île, d'Été",
    "land 00",
    " Land 01",
    "",
]

COMMON_LABELS = [
    "Pays tolls (% of adults)",
    "Pays tolls, male (% of adults)",
    "Pays tolls, female (% of adults)",
    "Pays tolls, male, rural (% of adults)",
    "Pays tolls, male, urban (% of adults)",
    "Saves: yes (% of adults)",
    "Saves: yes, young (% of adults)",
    "Saves: yes, older (% of adults)",
    "Saves: no, income, poorest 40% (% of households)",
    "Owes (local units)",
]

EDGE_CASE_LABELS = [
    None,
    "",
    " ",
    "Nothing",
    "Pays tolls (% of households)",
    "Pays toll (% of adults)",
    "Pays tolls, males (x)",
    "PAYS  TOLLS\t(% of adults)",
    " Pays tolls , male , rural\xa0(% of adults)",
    "Pays tolls, male, female, male (% of adults)",
    "Pays tolls, left-handed, left-handed,, in labor force (base: all, urban)",
    "(retired) Saves, out of labor force",
    "Saves: (%)",
    "Saves:",
    "Saves:\x0byes (%\nwrapped) (a b) (again)",
    "Saves, primary education or less, secondary education or more\n",
    "Épargne \U0001f600, young (% of adults)",
    "Épargne ～, young (% of adults)",
    "Long " + "winded, young " * 3000 + "(% of adults)",
]

VALUES = [None, None, NAN, INF, -INF, -99.0, 0.0, 5.0, 5.0, 15.0, 95.0, 100.0, 4200.0]

HEADER = "Country Name,Series Name,2017,2022"

CSV_LINES = [
    'Land 00,"Pays tolls, male (% of adults)",1.5,2.5',
    "Land 00,Pays tolls (% of adults),..,3",
    "Land 00,Pays tolls (% of adults),..,3",
    "Land 01,Saves: yes (% of adults), 7.5 ,+1e1",
    'Land 01,Saves: no (% of adults),"7,5",7.5%',
    "Land 02,Owes (local units),NaN,-.5,extra",
    "Land 02,Short (x),5.",
    "Land 02,Padded (x), ,\t4",
    '"Île, d\'Été", spaced ,"8",n/a',
    '"","",9,',
    ",No country (x),1,2",
    "#Land 03,..,NaN,NaN",
    "",
    " \t\x0b\x0c",
]

FOOTER = [",,,", ",,,", ",,,", "Data from the archive", "Last updated: never,,,"]

JSON_LINES = [
    '{"Country Name": "Land 00", "Series Name": "Pays tolls (% of adults)", "2017": 1, "2022": 2.5e1}',
    '{"2022": 4, "2017": "3", "Series Name": "\\u00c9pargne\\n(x)", "Country Name": ""}',
    '{"Series Name": "Nested (x)", "2017": {"2022": 9}, "2022": -1, "remark": [1, {"a": null}]}',
    '{"country name": "Land 01", "series name": "Wrong case (x)", "2017": 5}',
    '{"Country Name": "Land 01", "Series Name": "Flags (x)", "2017": true, "2022": null}',
    '{"Country Name": "Land 01", "Series Name": "Cut off (x)", "2017": "..", "2022": 1',
    "{'Series Name': 'Single quotes (x)', '2017': 1}",
    '{"2017": 1, "Series Name": "Bad escape \\u00e", "2022": 2}',
    "not json",
    "{}",
    " ",
]


def build_tables():
    rng = random.Random(7)

    def random_value():
        return (
            rng.choice(VALUES) if rng.random() < 0.35 else float(rng.randrange(20, 60))
        )

    def random_label():
        return rng.choice(
            EDGE_CASE_LABELS[:-1] if rng.random() < 0.2 else COMMON_LABELS
        )

    def random_country():
        return rng.choice([*COUNTRIES, None])

    panel = [
        (random_country(), random_label(), random_value(), random_value())
        for _ in range(450)
    ]
    panel += (
        [("Land 00", label, 1.0, 2.0) for label in EDGE_CASE_LABELS]
        + panel[:20]
        + [(None, None, None, None)] * 3
    )
    panel += [(name, "Constant (% of adults)", 0.1, 0.1) for name in COUNTRIES]
    history = [
        (
            random_country(),
            random_label(),
            *(rng.choice([None, random_value()]) for _ in HISTORY_YEARS),
        )
        for _ in range(120)
    ]
    return {
        "panel_rows": panel,
        "panel_history": history
        + history[:5]
        + [("Land 99", "Never asked (%)", *[None] * len(HISTORY_YEARS))],
        "staged_rows": [row[1:] for row in panel[300:]],
        "export_lines": _export_lines(),
        "panel_revisions": _revisions(rng, random_value),
        "countries": _register(rng),
        "label_rules": [
            (4, "topic", 2, "tolls", "travel"),
            (3, "topic", 2, "Pays", None),
            (9, "topic", 1, ", male", "men"),
            (5, "topic", 3, "", "anything"),
            (6, "unit", 1, "(%", "percent"),
            (7, "unit", 0, ".*", "pattern"),
            (8, "unit", 0, "_", "wildcard"),
            (1, "mood", 1, "Épargne \U0001f600, young", "glad"),
            (2, "mood", 1, "%\nwrapped", "broken"),
        ],
        **_published_star(rng, random_value),
    }


def build_skewed_tables():
    """Return the tables from :func:`build_tables`, skewed by hot keys or heavily duplicated rows."""
    rng = random.Random(11)
    tables = build_tables()
    label = COMMON_LABELS[0]
    start_time = datetime(2023, 6, 1)

    def random_values(count=2):
        return [rng.choice([*VALUES, *range(40, 70)]) for _ in range(count)]

    def make_revision(revision_id):
        revised_at = start_time + timedelta(minutes=20 * rng.randrange(150))
        return (
            revision_id,
            "Land 00",
            label,
            *random_values(),
            rng.choice(["upsert", "upsert", "delete"]),
            revised_at,
            revised_at,
        )

    hot_rows = {
        "panel_rows": [
            *(
                (
                    "Land 03",
                    f"Question {n // 2}, {['male', 'female'][n % 2]} (%)",
                    *random_values(),
                )
                for n in range(300)
            ),
            *((f"Place {n}", label, *random_values()) for n in range(300)),
            *[("Land 04", COMMON_LABELS[5], 30.0, 40.0)] * 300,
        ],
        "panel_history": [
            ("Land 03", label, *random_values(len(HISTORY_YEARS))) for _ in range(70)
        ],
        "staged_rows": [(label, *random_values()) for _ in range(150)]
        + [(COMMON_LABELS[5], 1.0, None)] * 150,
        "export_lines": as_lines(
            {"huge.csv": [HEADER, *CSV_LINES[:9] * 12, *FOOTER[2:]]}
        ),
        "panel_revisions": [
            *map(make_revision, range(2000, 2150)),
            *[make_revision(3000)] * 150,
        ],
        "countries": [
            (f"Place {n}", "Land 04", "North", "modest", n) for n in range(300)
        ],
        "wh_facts": [
            (2 * n + 1, 0, 2, 1, 2017, *random_values(1), "% of adults")
            for n in range(400)
        ],
    }
    for name, rows in hot_rows.items():
        tables[name] = rng.sample(tables[name] + rows, len(tables[name]) + len(rows))
    return tables


def _export_lines():
    records = [
        json.dumps(
            {"Country Name": "Land 02", "Series Name": f"Saves {n} (x)", "2022": n}
        )
        for n in range(4)
    ]
    files = {
        "full footer.csv": [HEADER, *CSV_LINES, *FOOTER],
        "2024/short+footer%20.v2.CSV": [
            '"country name", SERIES NAME ,2017 [a],2022 [b]',
            *CSV_LINES,
            *FOOTER[3:],
        ],
        "_five rows.csv": [HEADER, *CSV_LINES[:5]],
        "all equal.csv": [HEADER + ",", *[CSV_LINES[0]] * 8],
        "header only.csv": ["Territory,Series Name"],
        "blank header.csv": ["", *CSV_LINES[:2]],
        "reordered.csv": [
            "2022,Series Name,2012,Country Name,2012 again,Series Name",
            "1,Moved (x),2,Land 04,3,Other",
        ],
        "unlabelled.csv": [HEADER, *[f"Land 05,,{n}," for n in range(7)]],
        "records.json": JSON_LINES + records,
        "few.JSON": JSON_LINES[:3],
        "blank.json": [""],
        "records.jsonl": JSON_LINES[:2],
        "old.csv.bak": [HEADER, *CSV_LINES[:2]],
        "csv": [HEADER, *CSV_LINES[:2]],
    }
    return as_lines(files) + [
        ("headless.csv", 7, CSV_LINES[0]),
        ("headless.csv", 90_000, CSV_LINES[3]),
    ]


def _revisions(rng, random_value):
    # Bursts around quarter-end, month-end and both daylight saving time transitions.
    burst_starts = [
        datetime(2023, 3, 31, 22),
        datetime(2023, 3, 12),
        datetime(2023, 11, 5),
        datetime(2024, 12, 31, 22),
    ]
    delays = [
        timedelta(0),
        timedelta(hours=24),
        timedelta(hours=24, microseconds=1),
        timedelta(days=100),
    ]
    revisions = []
    for revision_id in rng.sample(range(1000), 160):
        revised_at = rng.choice(burst_starts) + timedelta(
            minutes=15 * rng.randrange(18), microseconds=rng.choice([0, 0, 1])
        )
        series_key = rng.choice([*COUNTRIES[:3], "Unlisted", None]), rng.choice(
            [*COMMON_LABELS[:3], *EDGE_CASE_LABELS[:2]]
        )
        change_kind = rng.choice(["upsert", "upsert", "delete"])
        revisions.append(
            (
                revision_id,
                *series_key,
                random_value(),
                random_value(),
                change_kind,
                revised_at,
                revised_at + rng.choice(delays),
            )
        )
    return revisions + revisions[:25]


def _register(rng):
    # The hierarchy covers a chain attached to a three-node cycle, a self-loop, a tree and a missing parent.
    parent_indices = [1, 2, 0, 0, 3, 4, 6, 6, None, 8, 8, 10]
    parent_names = [
        None if index is None else COUNTRIES[index] for index in parent_indices
    ] + ["Unlisted", "Land 11", "Land 05"]
    return [
        (
            name,
            parent,
            rng.choice(["North", "South", "unknown", None]),
            rng.choice(["modest", "wealthy", None]),
            rng.choice([None, 0, 10, 250, 4000, 4000]),
        )
        for name, parent in zip([*COUNTRIES[:14], "Silent"], parent_names)
    ]


def _published_star(rng, random_value):
    indicators = [
        (0, "Pays tolls "),
        (2**33, "Saves"),
        (7, ""),
        (9, "PAYS TOLLS"),
        (12, "Unused"),
    ]
    indicators += [(100 + number, f"Extra {number}") for number in range(12)]
    responses = [
        (1, "no response"),
        (2, "yes"),
        (3, "yes "),
        (4, None),
        (5, " "),
        (6, "no"),
        (8, "no"),
    ]
    demographics = [
        (1, "all adults", None, None, None, None, None),
        (2, "all adults", "male", None, None, None, None),
        (3, "all adults", "male", None, None, None, None),
        (4, "young", None, "poorest 40%", "rural", None, None),
        (5, "all adults", "", None, None, None, None),
    ]
    facts = [
        (
            fact_id,
            rng.choice([0, 0, 0, 2**33, 7, 9, 2**34, *range(100, 112)]),
            rng.choice([1, 1, 2, 3, 4, 5, 6, 8, 9]),
            rng.choice([1, 1, 1, 1, 2, 3, 4, 6]),
            rng.choice([1, 1, 1, 2, 2017, 1999, 404]),
            random_value(),
            rng.choice(["% of adults"] * 6 + ["%", " %", "", None]),
        )
        for fact_id in rng.sample(range(-(2**40), 2**40, 2**20), 700)
    ]
    return {
        "wh_time": [(1, 2022), (2, 2022), (2017, 2017), (1999, 1999), (5, 2007)],
        "wh_indicators": indicators,
        "wh_response_types": responses,
        "wh_demographics": demographics,
        "wh_facts": facts,
    }
