"""Pure-Python reference implementations of the page queries, using the standard library's HTML parser."""

import re
from datetime import date
from fractions import Fraction
from html.parser import HTMLParser
from urllib.parse import urlsplit

from pitchledger.schemas import DETAIL_DEFAULTS, RECORD_COLUMNS, SEASON_COUNTS
from tests.support.plain_warehouse import deduplicate_by_name
from tests.support.tables import select_fields

PAGE_KINDS = ("startseite", "profil", "leistungsdaten", "verletzungen", "transfers")


class Node:
    def __init__(self, tag, attributes=(), parent=None):
        self.tag = tag
        self.parent = parent
        self.children = []
        self.attributes = {name: value or "" for name, value in reversed(attributes)}

    def walk(self):
        for child in self.children:
            yield child
            if isinstance(child, Node):
                yield from child.walk()

    def matches(self, selector):
        tags, *classes = selector.split(".")
        node_classes = self.attributes.get("class", "").split()
        return (not tags or self.tag in tags.split("|")) and set(classes) <= set(
            node_classes
        )

    def all(self, selector):
        return [
            node
            for node in self.walk()
            if isinstance(node, Node) and node.matches(selector)
        ]

    def first(self, selector):
        return next(iter(self.all(selector)), None)

    def next_sibling(self, selector):
        next_siblings = self.parent.children[self.parent.children.index(self) + 1 :]
        return next(
            (
                node
                for node in next_siblings
                if isinstance(node, Node) and node.matches(selector)
            ),
            None,
        )

    def text(self):
        return "".join(node for node in self.walk() if isinstance(node, str)).strip()

    def joined(self, separator):
        return separator.join(
            node.strip()
            for node in self.walk()
            if isinstance(node, str) and node.strip()
        )


class TreeBuilder(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = self.open = Node("")
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attributes):
        self.open.children.append(node := Node(tag, attributes, self.open))
        if tag not in ("img", "br", "input", "meta"):
            self.open = node

    def handle_endtag(self, tag):
        node = self.open
        while node.parent and node.tag != tag:
            node = node.parent
        self.open = node.parent or self.open

    def handle_data(self, data):
        if self.open.tag not in ("script", "style"):
            self.open.children.append(data)


def parse_integer(text):
    return (
        int(text)
        if re.fullmatch(r"[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63
        else None
    )


def parse_date(year, month, day):
    if re.fullmatch(r"[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}", f"{year}/{month}/{day}"):
        try:
            return date(int(year), int(month), int(day))
        except ValueError:
            return None
    return None


def parse_money(text):
    text = text.lower().replace("€", "")
    suffix, multiplier = ("mill.", 10**6) if "mill." in text else ("mil", 10**3)
    number = text.replace(suffix, "").replace(",", ".").strip()
    if suffix not in text or not re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", number
    ):
        return 0
    return parse_integer(str(int(Fraction(number) * multiplier))) or 0


def extract_age_text(text):
    return text.rpartition("(")[2].replace(")", "") if "(" in text else text


def contains_any(text, *terms):
    return any(term in text.lower() for term in terms)


def build_detail_urls(profile_url):
    urls = {
        kind: profile_url.replace("/profil/", f"/{kind}/") for kind in PAGE_KINDS[1:]
    }
    return urls | {"transfers": urls["transfers"].partition("/plus/0")[0]}


class ReferenceScraper:
    """Parse the latest fetch of each URL. Each query method returns the expected rows for the query of that name."""

    def __init__(self, fetches, clubs=()):
        self.clubs = clubs
        self.latest, self.fetch_ids = {}, {}
        for fetch in sorted(
            fetches, key=lambda fetch: (fetch["fetched_at"], fetch["fetch_id"])
        ):
            self.latest[fetch["url"]] = fetch
            self.fetch_ids.setdefault(fetch["url"], set()).add(fetch["fetch_id"])
        self.trees = {
            url: TreeBuilder(fetch["html"]).root for url, fetch in self.latest.items()
        }
        self.loaded = {
            url for url, tree in self.trees.items() if tree.first(".data-header")
        }

    @staticmethod
    def kind(url):
        return next(
            (
                segment
                for segment in urlsplit(url).path.split("/")[2:3]
                if segment in PAGE_KINDS
            ),
            "other",
        )

    def pages(self, kind, loaded_only=True):
        matching_urls = (
            url
            for url in self.trees
            if self.kind(url) == kind and (url in self.loaded or not loaded_only)
        )
        return [(url, self.trees[url]) for url in matching_urls]

    def scan_current_pages(self):
        for url, fetch in self.latest.items():
            metadata = {
                "kind": self.kind(url),
                "copies": len(self.fetch_ids[url]),
                "loaded": url in self.loaded,
            }
            yield select_fields(fetch, ["url", "fetch_id", "fetched_at"]) | metadata

    def extract_squad_rows(self):
        for url, page in self.pages("startseite", loaded_only=False):
            body_rows = {
                row
                for table in page.all("table.items")
                for body in table.all("tbody")
                for row in body.all("tr")
            }
            for row_pos, row in enumerate(
                row for row in page.all("tr") if row in body_rows
            ):
                links = {
                    link for cell in row.all("td.hauptlink") for link in cell.all("a")
                }
                link = next((link for link in row.all("a") if link in links), None)
                position = row.first("td.posrela")
                value = row.first("td.rechts.hauptlink")
                yield {
                    "url": url,
                    "row_pos": row_pos,
                    "player_name": link and link.text(),
                    "href": link and link.attributes.get("href"),
                    "position_text": position
                    and re.sub(r"\s+", " ", position.joined(" ")),
                    "age_text": next((cell.text() for cell in row.all("td")[5:]), None),
                    "value_text": value and value.text(),
                }

    def extract_profiles(self):
        for url, page in self.pages("profil"):
            profile = select_fields(
                DETAIL_DEFAULTS, ["height_cm", "foot", "contract_end", "agency"]
            )
            for label in page.all("span.info-table__content--regular"):
                if value := label.next_sibling("span.info-table__content--bold"):
                    profile |= self.read_pair(label.joined(""), value.joined(""))
            yield {"url": url, **profile}

    @staticmethod
    def read_pair(label, value):
        heights = [
            int(f"{metres}{centimetres}")
            for metres, centimetres in re.findall(r"([0-9])[,.]([0-9][0-9])", value)
        ]
        label_mappings = [
            (["altura:"], {"height_cm": heights[0]} if heights else {}),
            (["pie:"], {"foot": value}),
            (
                ["contrato hasta:"],
                (
                    {"contract_end": parse_date(*value.split("/")[::-1])}
                    if value.count("/") == 2
                    else {}
                ),
            ),
            (["agente:", "representación:"], {"agency": value}),
        ]
        return next(
            (fields for terms, fields in label_mappings if contains_any(label, *terms)),
            {},
        )

    def extract_other_positions(self):
        for url, page in self.pages("profil"):
            terms = [
                term
                for term in page.all("dt")
                if contains_any(term.text(), "otras posiciones", "posición secundaria")
            ]
            positions = terms and terms[0].next_sibling("dd")
            yield {
                "url": url,
                "other_positions": positions.joined(", ") if positions else "Ninguna",
            }

    def extract_season_totals(self):
        for url, page in self.pages("leistungsdaten"):
            counts = dict.fromkeys(SEASON_COUNTS, 0)
            for table in page.all("table.items"):
                for row in [
                    row
                    for row in table.all("tr")
                    if contains_any(row.joined(" "), "total")
                ][:1]:
                    counts |= self.read_total_row(
                        [
                            re.sub("['.]", "", cell.text()).strip()
                            for cell in row.all("td|th")
                        ]
                    )
            yield {"url": url, **counts}

    @staticmethod
    def read_total_row(cells):
        card_columns = ["yellow_cards", "second_yellows", "red_cards"]
        role_columns = (
            [*card_columns, "goals_conceded", "clean_sheets"]
            if len(cells) >= 10
            else ["assists", *card_columns]
        )
        counts = {}
        for name, index in zip(
            ["appearances", "goals", "minutes_played", *role_columns],
            [2, 3, -1, 4, 5, 6, 7, 8],
        ):
            value = (
                None
                if index >= len(cells)
                else 0 if cells[index] in ("", "-") else parse_integer(cells[index])
            )
            if value is None:
                return counts
            counts[name] = value
        return dict.fromkeys(SEASON_COUNTS, 0) | counts

    @staticmethod
    def injuries_on(page):
        rows = [
            row
            for table in page.all("table.items")[:1]
            for body in table.all("tbody")[:1]
            for row in body.all("tr")
        ]
        for row_pos, row in enumerate(rows):
            cells = row.all("td")
            if len(cells) >= 5 and (
                len(rows) > 1
                or not contains_any(row.text(), "sin lesiones", "no hay datos")
            ):
                names = [
                    cell.joined(" ")
                    for cell in row.all("td.hauptlink")[:1] or [cells[2], cells[1]]
                ]
                durations = [
                    cell.joined("")
                    for cell in cells
                    if contains_any(cell.joined(""), "dias", "días")
                ]
                digits = re.findall("[0-9]+", durations[0]) if durations else []
                yield {
                    "row_pos": row_pos,
                    "season_text": cells[0].joined(""),
                    "injury": max(names, key=len),
                    "days_out": (digits and parse_integer(digits[0])) or 0,
                }

    def extract_injuries(self):
        return [
            {"url": url, **row}
            for url, page in self.pages("verletzungen")
            for row in self.injuries_on(page)
        ]

    def summarize_injuries(self):
        for url, page in self.pages("verletzungen"):
            rows = list(self.injuries_on(page))
            latest = (
                rows[0] if rows else {"injury": "Ninguna registrada", "days_out": 0}
            )
            count = sum("25/26" in row["season_text"] for row in rows)
            yield {
                "url": url,
                "injuries": count,
                "last_injury": latest["injury"],
                "last_injury_days": latest["days_out"],
            }

    @staticmethod
    def moves_on(page):
        histories = [
            widget
            for widget in page.all("tm-player-transfer-history")[:1]
            if widget.first("a")
        ]
        histories += [
            table
            for table in page.all("table")
            if contains_any(table.text(), "temporada")
        ]
        for row_pos, row in enumerate(
            histories[0].all("section|tr") if histories else []
        ):
            links = [
                link
                for link in row.all("a")
                if re.search("/vereins?/", link.attributes.get("href", ""))
            ]
            clubs = list(filter(None, (link.joined("") for link in links)))
            if clubs[1:]:
                yield {
                    "row_pos": row_pos,
                    "from_club": clubs[0],
                    "to_club": clubs[1],
                    "row_text": row.joined(" "),
                }

    def extract_transfers(self):
        return [
            {"url": url, **row}
            for url, page in self.pages("transfers", False)
            for row in self.moves_on(page)
        ]

    def real_moves(self):
        return [
            transfer
            for transfer in self.extract_transfers()
            if not contains_any(transfer["row_text"], "fin de cesión", "end of loan")
        ]

    def home_club_arrivals(self):
        arrivals = (
            transfer
            for transfer in self.real_moves()
            if contains_any(transfer["to_club"], "torvalia", "t. brezalla")
        )
        academy_terms = ("brezalla", "torvalia", "fútbol base")
        return [
            arrival | {"is_academy": contains_any(arrival["from_club"], *academy_terms)}
            for arrival in arrivals
        ]

    def classify_player_origins(self):
        latest_arrivals = {
            arrival["url"]: arrival for arrival in reversed(self.home_club_arrivals())
        }
        for url, _ in self.pages("transfers", False):
            arrival = latest_arrivals.get(
                url, {"is_academy": False, "from_club": "Desconocido"}
            )
            origin = "Canterano" if arrival["is_academy"] else arrival["from_club"]
            yield {
                "url": url,
                "is_academy": arrival["is_academy"],
                "previous_club": origin,
            }

    def clean_market_values(self):
        rows = (
            select_fields(row, ["url", "row_pos", "value_text"])
            for row in self.extract_squad_rows()
        )
        return [
            row | {"market_value_eur": parse_money(row["value_text"])}
            for row in rows
            if row["value_text"] is not None
        ]

    def clean_squads(self):
        for row in self.extract_squad_rows():
            if (
                row["player_name"]
                and extract_age_text(row["age_text"] or "")
                and None not in (row["href"], row["value_text"])
            ):
                listing = {
                    **select_fields(row, ["row_pos", "player_name"]),
                    "main_position": (row["position_text"] or "")
                    .replace(row["player_name"], "")
                    .strip(),
                    "age": parse_integer(extract_age_text(row["age_text"]).strip()),
                    "market_value_eur": parse_money(row["value_text"]),
                    "profile_url": f"https://futbol.example{row['href']}/plus/0?saison=2025",
                }
                yield from (
                    select_fields(club, ["club_pos", "club_name"]) | listing
                    for club in self.clubs
                    if club["url"] == row["url"]
                )

    def derive_page_urls(self):
        for profile_url in {listing["profile_url"] for listing in self.clean_squads()}:
            for kind, url in build_detail_urls(profile_url).items():
                yield {"profile_url": profile_url, "kind": kind, "url": url}

    def pages_to_refetch(self):
        urls_with_rows = {row["url"] for row in self.extract_squad_rows()}
        to_refetch = {
            (club["url"], "startseite")
            for club in self.clubs
            if club["url"] not in urls_with_rows
        }
        to_refetch |= {
            (page["url"], page["kind"])
            for page in self.derive_page_urls()
            if page["url"] not in self.loaded
        }
        for url, kind in to_refetch:
            yield {
                "url": url,
                "kind": kind,
                "reason": "blocked" if url in self.latest else "missing",
                "attempts": len(self.fetch_ids.get(url, ())),
                "last_fetched_at": self.latest.get(url, {}).get("fetched_at"),
            }

    def crawl_coverage_by_club(self):
        listings = list(self.clean_squads())
        columns = [
            "profiles_loaded",
            "performances_loaded",
            "injuries_loaded",
            "transfers_loaded",
        ]
        for club in self.clubs:
            player_urls = [
                build_detail_urls(row["profile_url"])
                for row in listings
                if row["club_pos"] == club["club_pos"]
            ]
            yield {
                **select_fields(club, ["club_pos", "club_name"]),
                "players": len(player_urls),
                **{
                    name: sum(urls[kind] in self.loaded for urls in player_urls)
                    for name, kind in zip(columns, PAGE_KINDS[1:])
                },
                "complete_players": sum(
                    self.loaded.issuperset(urls.values()) for urls in player_urls
                ),
            }

    def unreadable_squad_cells(self):
        checks_by_field = {
            "value_text": lambda text: parse_money(text) == 0,
            "age_text": lambda text: parse_integer(extract_age_text(text).strip())
            is None,
        }
        parse_failures = {}
        for row in self.extract_squad_rows():
            is_player_row = row["player_name"] and row["value_text"] is not None
            for field, is_unparseable in checks_by_field.items():
                if (
                    is_player_row
                    and row[field] not in (None, "", "-")
                    and is_unparseable(row[field])
                ):
                    parse_failures.setdefault((field, row[field]), []).append(
                        row["url"]
                    )
        for (field, text), urls in parse_failures.items():
            yield {
                "field": field,
                "raw_text": text,
                "cells": len(urls),
                "pages": len(set(urls)),
            }

    def scrape_player_records(self):
        sources = [
            ("profil", self.extract_profiles()),
            ("profil", self.extract_other_positions()),
            ("leistungsdaten", self.extract_season_totals()),
            ("verletzungen", self.summarize_injuries()),
            ("transfers", self.classify_player_origins()),
        ]
        sources = [(kind, {row["url"]: row for row in rows}) for kind, rows in sources]
        for listing in deduplicate_by_name(self.clean_squads()):
            urls = build_detail_urls(listing["profile_url"])
            record = listing | DETAIL_DEFAULTS
            for kind, rows in sources if listing["profile_url"] in self.loaded else []:
                record |= rows.get(urls[kind], {})
            yield select_fields(record, RECORD_COLUMNS)

    def injury_burden_by_type(self):
        groups = {}
        for row in self.extract_injuries():
            groups.setdefault((row["season_text"], row["injury"].lower()), []).append(
                row
            )
        for (season_text, injury), rows in groups.items():
            days = [row["days_out"] for row in rows if row["days_out"]]
            yield {
                "season_text": season_text,
                "injury": injury,
                "cases": len(rows),
                "players": len({row["url"] for row in rows}),
                "total_days": sum(days),
                "longest_days": max(days, default=0),
                "mean_days": sum(days) / len(days) if days else None,
            }

    def routes(self):
        routes = {}
        for transfer in self.real_moves():
            routes.setdefault((transfer["from_club"], transfer["to_club"]), set()).add(
                transfer["url"]
            )
        return routes

    def transfer_flows(self):
        routes = self.routes()
        for (origin, destination), players in routes.items():
            yield {
                "from_club": origin,
                "to_club": destination,
                "players": len(players),
                "reverse_players": len(routes.get((destination, origin), ())),
                "to_home": contains_any(destination, "torvalia", "t. brezalla"),
            }

    def transfer_steps_to_home(self):
        routes = self.routes()
        clubs = {club for route in routes for club in route}
        shortest_paths = {
            club: (0, None)
            for club in clubs
            if contains_any(club, "torvalia", "t. brezalla")
        }
        while frontier := sorted(
            (shortest_paths[dst][0] + 1, dst, src)
            for src, dst in routes
            if dst in shortest_paths and src not in shortest_paths
        ):
            shortest_paths |= {
                src: (steps, dst) for steps, dst, src in reversed(frontier)
            }
        return [
            dict(
                zip(
                    ["club_name", "steps", "next_club"],
                    [club, *shortest_paths.get(club, (None, None))],
                )
            )
            for club in clubs
        ]
