"""Small edge-case tables: nulls, negative and very large numbers, duplicates, orphaned keys and malformed HTML.

All data is synthetic, and the malformed text is intentional.
"""

import random
from datetime import date, datetime, timedelta

from pitchledger.schemas import (
    DETAIL_DEFAULTS,
    MEASURES,
    PLAYER_ATTRIBUTES,
    PLAYER_RECORD,
    STAGING_COLUMNS,
)
from tests.support.plain_pages import build_detail_urls
from tests.support.tables import SEASONS, make_club, select_fields

SITE = "https://futbol.example"
PLAYER_NAMES = [
    "Ana Ruiz",
    "ana ruiz",
    "Ana Ruiz ",
    "José",
    "Jose\u0301",
    "",
    'O\'Neil; "Jr"',
    "\uff5e",
    "\U0001f600",
]
PLAYER_NAMES += [f"Player {i}" for i in range(60)]
CLUBS = [
    "Sin equipo",
    "Club Norte",
    "club norte",
    "Club Sur",
    "",
    "#1 Club",
    "Nuevo",
    "Más nuevo",
]
TRANSFER_CLUBS = [
    "Torvalia CF",
    "T. BREZALLA",
    "Brezalla B",
    "Fútbol Base Sur",
    "Futbol Base",
    *"ABCDEFGHIJKLMNOP",
    "",
]
TEXTS = [
    "",
    " x ",
    "a;b",
    'say "hi"',
    '"',
    "back\\slash",
    "two\nlines",
    "cr\r\nlf",
    "null",
    "0",
    "NaN",
    "Ninguna",
    None,
]
HEADERS = [
    *['<header class="data-header"></header>'] * 12,
    "<DIV id=x CLASS='wide\ndata-header'>",
    '<img title="a > b" class=data-header>',
    '<p class="data-header-wait">data-header</p>',
    '<!-- <p class="data-header"> --><script>"<p class=data-header>"</script>',
    '<p data-class="data-header">',
]
MONEY = [
    "4,10 mill. €",
    "800 MIL €",
    "-",
    "",
    "500 €",
    "1.200,00 mill. €",
    ",5&nbsp;mill.",
    "-1,2345678 mill.",
    "mil",
]
MONEY += [
    "9223372036854,775807 mill.",
    "9223372036854,775808 mill.",
    "1e3 mil",
    "+7. mil",
    "0 mil",
    "3 mill",
]
AGES = [
    "14/03/2001 (24)",
    "(1) (&nbsp;-2 ))",
    "31",
    "31)",
    "-",
    "",
    "()",
    "( )",
    "x",
    "2.5",
    "9" * 20,
]
COUNTS = [
    *"0123456789" * 3,
    "-",
    "",
    "2.340'",
    " <b>1</b>2 ",
    "+3",
    "-4",
    "1,5",
    "<b>1</b> 2",
    "9" * 20,
]
LABELS = [
    "Altura:",
    "<b>ALTURA</b> :",
    "Pie:",
    "Contrato hasta:",
    "Agente:",
    "REPRESENTACIÓN:",
    "Pie: altura:",
    "Edad:",
]
VALUES = [
    "1,85&nbsp;m",
    "21.857",
    "185 cm",
    "30/06/2027",
    "1/7/2026",
    "31/02/2027",
    "06/2027",
    "//",
    "1/1/0000",
    "",
    "A <i>&amp;</i> B",
]
DAYS = [
    "23 días",
    "23 DIAS",
    "1 día",
    "1.024 días",
    "? días",
    "<b>1</b> 2 días",
    "9" * 20 + " días",
    "x",
]


def generate_edge_case_tables(seed=1):
    rng = random.Random(seed)
    tables = {
        **_generate_warehouse(rng),
        **_generate_runs(rng),
        **_generate_crawl(rng),
        "backup_lines": _generate_backup_lines(rng),
    }
    backup_days = {"0.csv": 9, "1.csv": 3, "2.csv": 3, "lost.csv": 1, "3.csv": 2}
    files = [
        {"file_name": name, "taken_at": datetime(2025, 9, day)}
        for name, day in backup_days.items()
    ]
    return {**tables, "backup_files": files, "payroll": _generate_payroll(rng)}


def _generate_record(rng, **overrides):
    choices = {
        "long": [None, 0, 0, -3, 1, 1, 2, 3, 7, 40],
        "boolean": [None, True, False],
        "date": [
            None,
            date(2025, 6, 30),
            date(2025, 7, 1),
            date(2026, 6, 30),
            date(2026, 7, 1),
            date(9999, 12, 31),
        ],
        "minutes_played": [None, 0, -90, 1, 400, 720, 900, 900, 905, 1800, 1800, 4000],
        "market_value_eur": [
            None,
            0,
            -5,
            1,
            25,
            10**5,
            10**5,
            3 * 10**6,
            10**9,
            10**9 + 1,
            10**12 + 1,
        ],
        "salary_eur": [None, None, 0, 0, 0, -1, 900_000, 10**12 + 1],
        "main_position": [None, "", "Portero", "portero"],
        "player_name": PLAYER_NAMES,
        "club_name": CLUBS,
        "profile_url": [*(f"/p/{i}" for i in range(600)), *PLAYER_NAMES[:9]],
    }

    def sample_value(field):
        texts = [*TEXTS, DETAIL_DEFAULTS.get(field.name)]
        return rng.choice(
            choices.get(field.name) or choices.get(field.dataType.typeName(), texts)
        )

    values = {field.name: sample_value(field) for field in PLAYER_RECORD}
    return values | (DETAIL_DEFAULTS if rng.random() < 0.1 else {}) | overrides


def _with_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 8)
    return rng.sample(rows, len(rows))


def _generate_warehouse(rng):
    player_ids = [-4, 0, 2**53 + 1, *range(2, 76, 2)]
    dim_player = [
        {
            "player_id": player_id,
            "player_name": name,
            **select_fields(_generate_record(rng), PLAYER_ATTRIBUTES),
        }
        for player_id, name in zip(
            player_ids, rng.sample(PLAYER_NAMES, len(player_ids))
        )
    ]
    fact_keys = {
        (
            rng.choice([*player_ids, 2**53 + 2, 3]),
            rng.choice([1, 1, 1, 2, 3, 4, 5, 6]),
            rng.choice([3, 3, 7, 7, 9, 99]),
        )
        for _ in range(700)
    }
    return {
        "dim_player": dim_player,
        "dim_club": [
            make_club(club_id, name) for club_id, name in enumerate(CLUBS[:5], start=1)
        ],
        "dim_season": [*SEASONS, {"season_id": 9, "season": "2026-2027"}],
        "stg_player": [
            select_fields(
                _generate_record(
                    rng, player_name=name, club_name=rng.choice(CLUBS[:5])
                ),
                STAGING_COLUMNS,
            )
            for name in rng.sample(PLAYER_NAMES, 45)
        ],
        "fact_player": [
            dict(zip(["player_id", "club_id", "season_id"], key))
            | select_fields(_generate_record(rng), MEASURES)
            for key in sorted(fact_keys)
        ],
    }


def _generate_runs(rng):
    def make_run(size):
        return [
            _generate_record(rng) | {"club_pos": i % 5 - 1, "row_pos": i // 5}
            for i in range(size)
        ]

    snapshots = [
        {"run_id": run_id, "scraped_at": datetime(2026, 1, rng.randint(1, 28)), **row}
        for run_id in (-2, 0, 5, 6)
        for row in make_run(45)
    ]
    return {
        "scraped_players": _with_duplicates(rng, make_run(70)),
        "player_snapshots": _with_duplicates(rng, snapshots),
    }


def _generate_payroll(rng):
    entries = [
        {
            "entry_id": entry_id,
            "reported_at": datetime(2026, 1, rng.randint(1, 3)),
            "player_name": rng.choice([*PLAYER_NAMES, None, "Sin identificar"]),
            "season": rng.choice(
                [
                    "2025-2026",
                    "2025-2026",
                    "2024-2025",
                    "2026-2027",
                    "25/26",
                    " 2025-2026",
                    None,
                ]
            ),
            "salary_eur": rng.choice([None, 0, -1, 900_000, 1000 + entry_id]),
        }
        for entry_id in range(400)
    ]
    return _with_duplicates(rng, entries)


def _generate_backup_lines(rng):
    def make_line():
        values = [
            "" if value is None else str(value)
            for value in _generate_record(rng).values()
        ]
        fields = [
            (
                '"' + text.replace('"', '""') + '"'
                if {";", '"'} & set(text) or rng.random() < 0.02
                else text
            )
            for text in values
        ]
        corruptions = [
            '"open',
            '"a"b',
            'a"b',
            "NaN",
            "nan",
            " 1",
            "1.0",
            "+5",
            "9" * 20,
            "TRUE",
            "fal\u017fe",
            "2026-2-3",
            "2026-02-30",
            "a;b",
            '""',
        ]
        for _ in range(rng.randint(0, 2)):
            fields[rng.choice([*range(26), 3, 20, 20, 21, 21])] = rng.choice(
                corruptions
            )
        text = ";".join(fields)
        return rng.choice([text] * 8 + ["", text[:40]])

    lines = [
        {"file_name": f"{i % 6}.csv", "line_no": i // 6 + 1, "line_text": make_line()}
        for i in range(600)
    ]
    return _with_duplicates(rng, lines)


def _generate_crawl(rng):
    def repeat_up_to(builder, max_count):
        return "".join(builder() for _ in range(rng.randint(0, max_count)))

    def wrap_in_tags(texts, tag="td"):
        return "".join(f"<{tag}>{text}</{tag}>" for text in texts)

    def make_squad_row():
        name = rng.choice(PLAYER_NAMES)
        link = rng.choice(
            [f'<a href="{rng.choice(hrefs)}">\n {name}&nbsp;</a>'] * 9
            + [f"<a>{name}</a>", ""]
        )
        position = "<tr><td>Defensa \n&nbsp;central</td></tr>"
        nested_table = f'<table><tr><td><img></td><td class="hauptlink">{link}</td></tr>{position}</table>'
        value_class = rng.choice(
            ["rechts hauptlink"] * 6 + ["hauptlink up rechts", "rechts"]
        )
        value_cell = f'<td class="{value_class}">{rng.choice(MONEY)}</td>'
        age = rng.choice(AGES[:1] * 9 + AGES)
        position_class = rng.choice(["posrela"] * 5 + ["x"])
        return f'<tr><td>8</td><td class="{position_class}">{nested_table}</td>{wrap_in_tags([age, ""])}{value_cell}</tr>'

    def make_profile_field():
        label = (
            f'<span class="info-table__content--regular">{rng.choice(LABELS)}</span>'
        )
        value = f'<span class="x info-table__content--bold">{rng.choice(VALUES)}</span>'
        return rng.choice(
            [label + value] * 4
            + [label, f"<p>{label}</p>{value}", f"{label}<p>{value}</p><br>"]
        )

    def make_position_list():
        term = rng.choice(
            [
                "POSICIÓN SECUNDARIA:",
                "Otras <b>posiciones</b>",
                "Posicion secundaria",
                "Principal",
            ]
        )
        positions = repeat_up_to(
            lambda: wrap_in_tags(
                [rng.choice(["", "Pivote <br> Extremo", " Portero"])], "dd"
            ),
            2,
        )
        return f"<dl><dt>{term}</dt>{positions}</dl>"

    def make_totals_table():
        def make_row():
            texts = [
                "",
                rng.choice(["Total:", "SUBTOTAL", "Liga", "To<b>tal</b>"]),
                *rng.choices(COUNTS, k=9),
            ]
            width = rng.choice([2, 3, 4, 7, 8, 9, 9, 9, 10, 10, 11])
            return f"<tr>{wrap_in_tags(texts[:width], rng.choice(['td', 'th']))}</tr>"

        return f'<table class="{rng.choice(["items"] * 5 + ["items-foot"])}">{repeat_up_to(make_row, 4)}</table>'

    def make_injury_row():
        name_cell = rng.choice(
            [
                '<td class="hauptlink">Rotura <i>ÓSEA</i></td>',
                '<td class="hauptlink"></td>',
                *(wrap_in_tags([text]) for text in ("Gripe", "GRIPE", "Sin lesiones")),
            ]
        )
        trailing_texts = [
            rng.choice(["12345", "1", "01/10/2025"]),
            *rng.choices(DAYS, k=rng.choice([1, 2, 2, 3])),
        ]
        return f"<tr>{wrap_in_tags([rng.choice(['25/26', 'T. 25 <b>/26</b>', '24/25', ''])])}{name_cell}{wrap_in_tags(trailing_texts)}</tr>"

    def make_transfer_row(tag):
        def make_link():
            kind = rng.choice(["verein", "verein", "vereins", "spieler"])
            return f'<a href="/x/{kind}/1">{rng.choice(TRANSFER_CLUBS)}</a>'

        note = rng.choice(
            [
                "Cesión",
                "1 mill. €",
                "<a>?</a>",
                "FIN DE CESI&Oacute;N",
                "End <b>of</b> loan",
            ]
        )
        return f"<{tag}>{make_link()}{make_link()}{repeat_up_to(make_link, 1)}{note}{rng.choice([f'</{tag}>'] * 9 + [''])}"

    def make_transfer_history():
        table = f"<table><tr><th>{rng.choice(['TEMPORADA', 'Fecha'])}</th></tr>{repeat_up_to(lambda: make_transfer_row('tr'), 5)}</table>"
        return f"{table}<tm-player-transfer-history>{repeat_up_to(lambda: make_transfer_row('section'), 3)}</tm-player-transfer-history>"

    body_builders = {
        "startseite": lambda: f'<table class="items"><tbody>{"".join(make_squad_row() for _ in range(25))}</tbody></table>',
        "profil": lambda: f"<div>{repeat_up_to(make_profile_field, 12)}</div>{repeat_up_to(make_position_list, 3)}",
        "leistungsdaten": lambda: repeat_up_to(make_totals_table, 4),
        "verletzungen": lambda: f'<table class="items">{wrap_in_tags([repeat_up_to(make_injury_row, 4), make_injury_row()], "tbody")}</table>',
        "transfers": make_transfer_history,
    }

    def make_page(url):
        body = next(
            (
                builder()
                for kind, builder in body_builders.items()
                if f"/{kind}/" in url
            ),
            "",
        )
        html = (
            f"<!DOCTYPE html><html><body>{rng.choice(HEADERS)}</b>{body}</body></html>"
        )
        return rng.choice(
            [html] * 20 + [None, "", html[: html.index(">", len(html) // 2) + 1]]
        )

    hrefs = [f"/p{i}/profil/spieler/{i}" for i in range(45)]
    hrefs += [
        "/a/leistungsdaten/spieler/1",
        "/a/b/profil/2",
        "/a/profil/x/profil/plus/0/3",
        "/a/Profil/4",
    ]
    squad_urls = [f"{SITE}/c{i}/startseite/verein/{i}" for i in range(8)]
    detail_urls = sorted(
        {
            url
            for href in hrefs
            for url in build_detail_urls(f"{SITE}{href}/plus/0?saison=2025").values()
        }
    )
    urls = [
        *squad_urls,
        *rng.sample(detail_urls, len(detail_urls) - 10),
        "",
        SITE,
        f"{SITE}/x/profil?y",
        f"{SITE}/x?y=/profil/",
    ]
    urls += rng.choices(urls, k=60) + [squad_urls[0]] * 40
    fetches = [
        {
            "fetch_id": fetch_id,
            "url": url,
            "fetched_at": datetime(2026, 3, 2)
            + timedelta(minutes=40 * rng.randint(0, 5)),
            "html": make_page(url),
        }
        for fetch_id, url in enumerate(urls)
    ]
    target_urls = [
        *squad_urls[:7],
        squad_urls[1],
        f"{SITE}/gone/startseite/verein/9",
        detail_urls[-1],
    ]
    clubs = [
        {"club_pos": 50 - 3 * i, "club_name": rng.choice(CLUBS), "url": url}
        for i, url in enumerate(target_urls)
    ]
    return {"stored_pages": _with_duplicates(rng, fetches), "target_clubs": clubs}
