"""Tests for record extraction, using hand-written synthetic HTML pages."""

from datetime import date, datetime

import pytest

from pitchledger.config import HomeClub, ScrapeSettings, Season
from pitchledger.operators import extract
from pitchledger.plans.ingest import Crawl, scrape_records
from pitchledger.schemas import DETAIL_DEFAULTS, SEASON_COUNTS
from pitchledger.sources.exports import read_backup
from tests.support.tables import assert_same_rows, make_df, collect_rows, write_tables

SITE = "https://b.example"
HEADER = '<header class="data-header"></header>'
OUTFIELD = ["", "Total:", "25", "10", "5", "4", "-", "1", "1.800'"]
OUTFIELD_COUNTS = {
    "appearances": 25,
    "goals": 10,
    "assists": 5,
    "yellow_cards": 4,
    "red_cards": 1,
    "minutes_played": 1800,
}


def table(*rows):
    body = "".join(
        "<tr>" + "".join(f"<td>{cell}</td>" for cell in cells) + "</tr>"
        for cells in rows
    )
    return f'<table class="items"><tbody>{body}</tbody></table>'


def make_transfer_history_html(*transfers):
    format_link = '<a href="/x/verein/1">{}</a>'.format
    rows = "".join(
        f"<section>{format_link(from_club)}{format_link(to_club)}{note}</section>"
        for from_club, to_club, note in transfers
    )
    return f"<tm-player-transfer-history>{rows}</tm-player-transfer-history>"


def make_squad_html(*names):
    row_template = """<tr><td>8</td><td class="posrela"><table>
        <tr><td><img></td><td class="hauptlink"><a href="/{0}/profil/spieler/1">{0}</a></td></tr>
        <tr><td>Pivote</td></tr></table></td>
        <td>14/03/2001 (24)</td><td></td><td class="rechts hauptlink">12,50 mill. €</td></tr>"""
    return f'<table class="items"><tbody>{"".join(map(row_template.format, names))}</tbody></table>'


def make_fetches(pages):
    return [
        {
            "fetch_id": fetch_id,
            "url": SITE + path,
            "fetched_at": datetime(2026, 3, 2),
            "html": html,
        }
        for fetch_id, (path, html) in enumerate(pages)
    ]


def run_extractor(spark, kind, pages, extractor):
    pages_df = make_df(
        spark,
        "stored_pages",
        make_fetches((f"/{i}/{kind}/1", html) for i, html in enumerate(pages)),
    )
    return collect_rows(extractor(pages_df).orderBy("url").drop("url"))


def test_season_totals_are_parsed_up_to_first_invalid_cell(spark):
    goalkeeper_row = ["", "Total:", "11", "-", "2", "-", "-", "12", "4", "905'"]
    malformed_row = ["", "Total:", "7", "x", "1", "2", "-", "-", "720'"]
    goalkeeper_counts = {
        "appearances": 11,
        "yellow_cards": 2,
        "goals_conceded": 12,
        "clean_sheets": 4,
        "minutes_played": 905,
    }
    cases = [
        (table(OUTFIELD, goalkeeper_row), OUTFIELD_COUNTS),
        (table(OUTFIELD) + table(goalkeeper_row), goalkeeper_counts),
        (table(malformed_row), {"appearances": 7}),
        (table(OUTFIELD) + table(malformed_row), OUTFIELD_COUNTS | {"appearances": 7}),
        ("", {}),
    ]
    actual = run_extractor(
        spark,
        "leistungsdaten",
        [HEADER + html for html, _ in cases],
        extract.season_totals,
    )
    assert actual == [dict.fromkeys(SEASON_COUNTS, 0) | counts for _, counts in cases]


def test_injury_summary_counts_by_season_and_uses_first_row_as_latest(spark):
    sprain = ["25/26", "Esguince", "", "", "23 días"]
    tear = ["24/25", "Rotura", "", "", "90 días"]
    cases = [
        (table(sprain, sprain, tear), (2, "Esguince", 23)),
        (table(tear, sprain), (1, "Rotura", 90)),
        (table(["Sin lesiones", "", "", "", ""]), (0, "Ninguna registrada", 0)),
        (
            table(["25/26", "Gripe", "01/10/2025", "05/10/2025", "4 días"]),
            (1, "01/10/2025", 4),
        ),
    ]
    pages = [HEADER + html for html, _ in cases]
    actual = run_extractor(
        spark,
        "verletzungen",
        pages,
        lambda df: extract.injury_summaries(df, Season(2025)),
    )
    assert [tuple(row.values()) for row in actual] == [summary for _, summary in cases]


def test_origin_uses_first_listed_arrival_excluding_loan_returns(spark):
    cases = [
        (
            make_transfer_history_html(
                ("Sur", "Torvalia", "Fin de cesión"),
                ("Torvalia", "Sur", ""),
                ("Norte", "Torvalia", ""),
            ),
            (False, "Norte"),
        ),
        (
            make_transfer_history_html(("T. Brezalla", "Torvalia", "")),
            (True, "Canterano"),
        ),
        (make_transfer_history_html(("Sur", "Torvalia", "Cesión")), (False, "Sur")),
        (make_transfer_history_html(("Norte", "Sur", "")), (False, "Desconocido")),
        (None, (False, "Desconocido")),
    ]
    actual = run_extractor(
        spark,
        "transfers",
        [html for html, _ in cases],
        lambda df: extract.origins(df, HomeClub()),
    )
    assert [tuple(row.values()) for row in actual] == [origin for _, origin in cases]


@pytest.fixture(scope="module")
def crawl(tmp_path_factory):
    profile_html = """<span class="info-table__content--regular">Altura:</span>
        <span class="info-table__content--bold">1,85&nbsp;m</span>
        <span class="info-table__content--regular">Contrato hasta:</span>
        <span class="info-table__content--bold">30/06/2033</span>
        <dl><dt>Posición secundaria:</dt><dd>Mediocentro</dd><dd>Defensa central</dd></dl>"""
    pages = [
        ("/norte/startseite/verein/1", make_squad_html("Ana", "Bea", "Cruz")),
        ("/sur/startseite/verein/2", make_squad_html("Ana")),
    ]
    for name in ("Ana", "Bea"):
        pages += [
            (f"/{name}/profil/spieler/1/plus/0?saison=2030", HEADER + profile_html),
            (
                f"/{name}/leistungsdaten/spieler/1/plus/0?saison=2030",
                HEADER + table(OUTFIELD),
            ),
            (
                f"/{name}/verletzungen/spieler/1/plus/0?saison=2030",
                HEADER + table(["30/31", "Gripe", "", "", "4 días"]),
            ),
            (
                f"/{name}/transfers/spieler/1",
                make_transfer_history_html(("Norte B", "Club Norte", "")),
            ),
        ]
    pages.append(("/Bea/profil/spieler/1/plus/0?saison=2030", "<p>Un momento</p>"))
    clubs = [
        {
            "club_pos": 5,
            "club_name": "Norte",
            "url": f"{SITE}/norte/startseite/verein/1",
        },
        {"club_pos": 2, "club_name": "Sur", "url": f"{SITE}/sur/startseite/verein/2"},
        {"club_pos": 9, "club_name": "Este", "url": f"{SITE}/este/startseite/verein/3"},
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("crawl"),
        stored_pages=make_fetches(pages),
        target_clubs=clubs,
    )
    settings = ScrapeSettings(
        Season(2030), SITE, HomeClub(("club norte",), ("norte b",))
    )
    return Crawl(
        f"{data_dir}/stored_pages.parquet",
        f"{data_dir}/target_clubs.parquet",
        f"{data_dir}/backup",
        settings,
    )


def test_scrape_applies_settings_and_falls_back_to_defaults(spark, crawl):
    def make_default_record(name, club_name):
        listing = {
            "club_name": club_name,
            "player_name": name,
            "main_position": "Pivote",
            "age": 24,
        }
        url = f"{SITE}/{name}/profil/spieler/1/plus/0?saison=2030"
        return (
            listing
            | {"market_value_eur": 12_500_000, "profile_url": url}
            | DETAIL_DEFAULTS
        )

    details = {
        **OUTFIELD_COUNTS,
        **{
            "height_cm": 185,
            "contract_end": date(2033, 6, 30),
            "other_positions": "Mediocentro",
        },
        **{
            "injuries": 1,
            "last_injury": "Gripe",
            "last_injury_days": 4,
            "is_academy": True,
            "previous_club": "Canterano",
        },
    }
    expected = [
        make_default_record("Ana", "Sur") | details,
        make_default_record("Bea", "Norte"),
        make_default_record("Cruz", "Norte"),
    ]
    scrape_result = scrape_records(spark, crawl)
    assert_same_rows(scrape_result.records, expected)
    assert_same_rows(read_backup(spark, crawl.backup), expected)
    assert [
        row["club_name"] for row in scrape_result.clubs_without_players.collect()
    ] == ["Este"]
