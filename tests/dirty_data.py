"""Generator for a small synthetic landing dataset with many data quality issues.

Values are sampled from short lists to produce duplicate keys, out-of-order versions and orphaned references.
"""

import random
from pathlib import Path

from dealerlake.functions import parsing
from dealerlake.sources import catalog
from tests.support import land, utc

DATES = [
    "20230105",
    "2023-11-30",
    "20240229",
    "20240630",
    "2024-07-01",
    "20241231",
    "2025-01-01",
    "20250401",
]
DATES += ["20250531", "20250629", "2025-06-30", "00010101", "1582-10-10"]
BAD_DATES = [
    "00000000",
    "99991231",
    "9999-12-31",
    "20230229",
    "2024-1-05",
    "2024-0105",
    "00000101",
    "20240105\n",
]
NUMBERS = [
    "0",
    "1",
    "2",
    "3.000",
    "2.01",
    "12.5-",
    "-12.50",
    "0.005",
    "0.0005-",
    "007.9855",
    "9999999999.9994",
]
BAD_NUMBERS = [
    "1,234.50",
    "-1-",
    "1e3",
    ".5",
    "5.",
    "+5",
    "-",
    "١٢",
    "5\n",
    "9999999999999.995",
    "9" * 45,
]
TEXTS = [
    "Campo",
    "Ñandú Sur",
    'a "b", c',
    "tab\t",
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "back\\slash\\",
    "🚜",
    "#1",
]
IDS = ["1", "0001", "2", "20", "100", "000100", "A7", "0A7", "31", "32", "4_1", "0 5"]
ITEMS = ["000010", "10", "000020", "100", "5", "1234567"]
PLANTS = ["1010", "1020", "2010", ""]
CATEGORIES = ["M", "M", "M", "N", "O", "S", "J"]

CHOICES = {
    "change_mode": ["I", "U", "U", "U", "D"],
    "posnr": [*ITEMS, "000000", "000000"],
    "posnv": ITEMS,
    "posnn": ITEMS,
    "aupos": ITEMS,
    "werks": PLANTS,
    "swerk": PLANTS,
    "spras": ["S", "S", "E"],
    "spart": ["M0", "M1", "MN1", "M6", "R1", "m0", "M\\"],
    "matkl": ["0042", "0042", "0047", "42"],
    "mfrnr": ["0731", "731", "0655"],
    "mtart": ["HAWA", "ERSA"],
    "vbtyp": CATEGORIES,
    "vbtyp_n": CATEGORIES,
    "rfbsk": ["C", "C", "A", "B", "c", ""],
    "sfakn": ["", "", "", "0020", "000"],
    "vkorg": ["1000", "1000", "2000"],
    "bukrs": ["1000", "2000"],
    "belnr": ["01", "1", "002"],
    "gjahr": ["2024", "2025"],
    "buzei": ["001", "002"],
    "waerk": ["CLP", "USD"],
    "waers": ["CLP", "USD"],
    "charg": ["B1", "B2", "20", ""],
    "charge": ["B1", "B2", "20", ""],
    "abgru": ["", "", "Z1"],
    "augbl": ["", "15"],
    "shkzg": ["S", "S", "H"],
    "zterm": ["Z030", "Z060"],
    "parvw": ["VE", "VE", "AG", "ve", "VE\t"],
    "objectclas": [
        "DEBI",
        "DEBI",
        "MATERIAL",
        "VERKBELEG",
        "FAKTBELEG",
        "EQUI",
        "FKKKO",
        "DEBITOR",
    ],
    "objectid": ["1", "0001", "20", "A7", "0 5", "999"],
    "tabname": ["T"],
    "tabkey": ["1", "2"],
    "fname": ["STRAS", "ORT01", "KEY"],
    "chngind": ["U", "U", "I", "D"],
    "utime": [
        "000000",
        "035959",
        "040000",
        "235959",
        "240000",
        "126000",
        "1200",
        "12000a",
    ],
    "stcd1": ["11.222.333-4", "112223334", "5-K", "6-K", "7", "8", "none"],
    "tel_number": ["+11 222 3334", "123456", "(1) 234567", "1234567", "ask"],
    "email": ["Ana@Ñu.example", "ana@ñu.example", "none", "b@c.example"],
}
VALUES_BY_PARSER = {
    parsing.text: TEXTS,
    parsing.parse_identifier: [*IDS, "000"],
    parsing.parse_flag: ["", "", "", "X", "x"],
    parsing.day: DATES * 3 + BAD_DATES,
    parsing.amount: NUMBERS * 3 + BAD_NUMBERS,
    parsing.quantity: NUMBERS * 3 + BAD_NUMBERS,
}
ROW_COUNTS = {
    "customer": 16,
    "seller": 8,
    "material": 50,
    "equipment": 30,
    "doc_flow": 110,
    "doc_partners": 80,
}

BRAND_RULES = [
    ("ACME", "PART", "mfrnr", "IN", "0731", "PARTS", "plain"),
    (
        "ACME",
        "PART",
        "mfrnr",
        "IN",
        "0731",
        "SPARES",
        'repeated, with "another" category',
    ),
    ("ACME", "PART", "mfrnr", "NE", "0655", "PARTS", "unknown operator"),
    (" ACME ", "MACHINE", "spart", "LIKE", "M%", "MACHINERY", " padded "),
    ("ACME", "MACHINE", "matkl", "EQ", "0042 ", "MACHINERY", "two\r\nlines"),
    ("AARD'S ${x}", "PART", "mtart", "EQ", "HAWA", None, None),
    ("AARD'S ${x}", "PART", "spart", "LIKE", "_\\", "PARTS", "back\\slash\\"),
    ("BORVEX", "MACHINE", "spart", "LIKE", "M_", "MACHINERY", ""),
    ("BORVEX", "PART", "colour", "EQ", "", "PARTS", "unknown field"),
    ("ZED", "PART", "mfrnr", "EQ", None, "PARTS", "blank value"),
    ("ZED", "SERVICE", "spart", "LIKE", "%", "SERVICE", "unknown type"),
    (None, "MACHINE", "spart", "LIKE", "%", "MACHINERY", "no brand"),
    (None,) * 7,
]
CONFIG_CODES = [
    ("vehicle_state", "M0", "U", "conflicting"),
    ("vehicle_state", " M0", "N", "new"),
    (" vehicle_state ", "M1", "U", None),
    ("vehicle_state", None, "X", "blank division"),
    ("plant", "1010", "1000", 'Casa "Matriz", Sur'),
    ("plant", "1010 ", "1000", 'Casa "Matriz", Sur'),
    ("plant", "2010", "2000", None),
    ("plant", "9999", "1000", "unused"),
    ("plant", "", "1000", "blank"),
    ("other", "1020", "1000", "another list"),
]


def land_dirty_data(landing_dir: Path, seed: int) -> str:
    """Write dirty data for all twelve source tables to the landing directory."""
    rng = random.Random(seed)
    extraction_times = [
        utc(2023, 1, 1),
        utc(2024, 6, 30, 20),
        utc(2024, 7, 1),
        utc(2025, 1, 1),
        utc(2025, 1, 1, 4),
    ]

    def sample_value(source: catalog.Source, column: str) -> str | None:
        value = rng.choice(
            CHOICES.get(column) or VALUES_BY_PARSER[source.readers[column]]
        )
        missing_value = "" if column in source.key else None
        return rng.choices([value, f" {value}  ", missing_value], [18, 2, 1])[0]

    tables = {}
    for source in catalog.ERP_TABLES:
        rows = [
            {"seq": seq, "extracted_at": rng.choice(extraction_times)}
            | {column: sample_value(source, column) for column in source.readers}
            for seq in range(ROW_COUNTS.get(source.name, 300))
        ]
        rows += rng.choices(rows, k=len(rows) // 5)
        rng.shuffle(rows)
        tables[source.landed_as] = rows
    tables["doc_partners"] += [{}, {}, {"parvw": ""}]
    return land(
        landing_dir,
        **tables,
        brand_rules=[
            dict(zip(catalog.BRAND_RULES.readers, rule)) for rule in BRAND_RULES
        ],
        config_codes=[
            dict(zip(["config_name", *catalog.PLANTS.readers], code))
            for code in CONFIG_CODES
        ],
    )
