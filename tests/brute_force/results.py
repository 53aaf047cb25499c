"""Compute expected query results. Each public method is named after the query it reproduces."""

import csv
import re
from collections import Counter, defaultdict
from datetime import timedelta
from functools import cached_property
from itertools import count, pairwise
from urllib.parse import urlsplit

from tests.brute_force import fields
from tests.brute_force.dom import collapse_whitespace, parse
from tests.helpers import DIRECTORY_HEADER, read_table_rows

DIRECTORY_ORIGIN = "https://www.gids.example"
EXPORT_COLUMNS = ("postcode", "name", "street", "town", "contact")
NULL_TOKENS = {
    "",
    "#N/A N/A",
    *"NA N/A n/a #N/A #NA <NA> NULL null None NaN nan -NaN -nan".split(),
}
NULL_TOKENS |= {"1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"}
NOTICES = {
    "error": "Fout",
    "none": "Geen FNRS-bedrijf",
    "no_link": "Geen klikbaar resultaat",
    "mismatch": "Geen FNRS-bedrijf (postcode mismatch)",
}


def pc6(postcode):
    return fields.found(
        r"\A[0-9]{4}[A-Z]{2}\Z", "".join((postcode or "").split()).upper()
    )


def edit_similarity(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return 1 - row[-1] / max(len(left), len(right))


def find_closest_match(input_name, candidates):
    return min(
        ((name, edit_similarity(input_name, name)) for name in candidates),
        key=lambda x: (-x[1], x[0]),
        default=(None, None),
    )


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


class _Tables:
    def __init__(self, folder):
        self._folder = folder

    def _rows(self, table):
        return read_table_rows(self._folder, table)

    def _log(self, table):
        fetches_by_id = {row["fetch_id"]: row for row in self._rows(table)}
        return sorted(
            fetches_by_id.values(), key=lambda row: (row["fetched_at"], row["fetch_id"])
        )

    def _good(self, table):
        return [
            row
            for row in self._log(table)
            if row["http_status"] == 200 and row["html"] is not None
        ]

    @cached_property
    def _keys(self):
        return {pc6(row["postcode_laden"]) for row in self._rows("load_locations")} - {
            None
        }

    @cached_property
    def _spellings(self):
        return sorted(
            (row["priority"], row["province"], row["spelling"])
            for row in self._rows("province_variants")
        )


class _Pages(_Tables):
    @cached_property
    def _current(self):
        return {row["url"]: row for row in self._good("crawl_pages")}

    @cached_property
    def _pages(self):
        return {url: parse(row["html"]) for url, row in self._current.items()}

    @cached_property
    def _records(self):
        return {url: fields.record(page, url) for url, page in self._pages.items()}

    def _numbered(self, extract_items):
        return [
            (url, position, *item)
            for url, page in self._pages.items()
            for position, item in enumerate(extract_items(page), 1)
        ]

    def page_text(self):
        return [
            (url, page.spaced, page.collapsed, len(page.pieces))
            for url, page in self._pages.items()
        ]

    def page_elements(self):
        tags = "h1 h2 h3 h4 p strong b".split()
        return self._numbered(
            lambda page: [
                (element.tag, element.glued, element.spaced)
                for element in page.find(*tags)
            ]
        )

    def page_links(self):
        def parse_link(link):
            url = fields.target(link, DIRECTORY_ORIGIN)
            return (
                url,
                urlsplit(url).netloc,
                urlsplit(url).path,
                fields.last_segment(url).lower(),
                link.collapsed,
            )

        return self._numbered(lambda page: map(parse_link, page.links()))

    def page_province_mentions(self):
        mentions = {
            (url, province): source
            for url, page in self._pages.items()
            for source, text in (("text", page.spaced), ("url", url))
            for _, province, spelling in self._spellings
            if spelling in text.lower()
        }
        return [(*key, source) for key, source in mentions.items()]

    def listing_blocks(self):
        return self._numbered(
            lambda page: [
                (selector, dedup_key, card.collapsed)
                for selector, dedup_key, card in fields.cards(page)
            ]
        )

    def listing_block_fields(self):
        return self._numbered(
            lambda page: [
                fields.extract_card_fields(card) for _, _, card in fields.cards(page)
            ]
        )

    def company_name(self):
        return [(url, *fields.name(page, url)) for url, page in self._pages.items()]

    def company_address_block(self):
        return [(url, *fields.block(page)) for url, page in self._pages.items()]

    def company_address_intro(self):
        return [(url, *fields.intro(page)) for url, page in self._pages.items()]

    def company_contact(self):
        return [(url, *fields.contact(page)) for url, page in self._pages.items()]

    def company_records(self):
        return [
            (url, self._current[url]["fetch_id"], *record.values())
            for url, record in self._records.items()
        ]

    def stream_company_records(self):
        return [(*row[:-1], row[4] in self._keys) for row in self.company_records()]

    def recrawl_changes(self):
        for url, fetches in group_by(
            self._good("crawl_pages"), lambda row: row["url"]
        ).items():
            for previous, current in pairwise(fetches):
                old, new = (
                    fields.record(parse(row["html"]), url)
                    for row in (previous, current)
                )
                fetch_metadata = url, current["fetched_at"], previous["fetch_id"]
                for column in EXPORT_COLUMNS:
                    if old[column] != new[column]:
                        yield current["fetch_id"], column, *fetch_metadata, old[
                            column
                        ], new[column]


class _Crawl(_Pages):
    @cached_property
    def _roots(self):
        return sorted({run["root_url"] for run in self._rows("crawl_runs")})

    def _targets(self, url):
        return (
            [fields.target(link, DIRECTORY_ORIGIN) for link in self._pages[url].links()]
            if url in self._pages
            else []
        )

    def _places_of(self, root):
        heading, position = None, 0
        for element in self._pages[root].find() if root in self._pages else []:
            if element.tag in ("h2", "h3", "h4", "strong", "b"):
                heading = element.glued
            elif element.tag == "a" and "href" in element.attributes:
                position = position + 1
                url = fields.target(element, DIRECTORY_ORIGIN)
                provinces = [
                    name
                    for _, name, spelling in self._spellings
                    if spelling in collapse_whitespace(heading or "").lower()
                ]
                if "gids.example" in urlsplit(url).netloc and url != root:
                    yield root, position, url, heading, [*provinces, None][0]

    def _fetched_places(self):
        return {link[2] for link in self.place_links()} & set(self._pages)

    def _companies_on(self, place_url, page_url=None):
        path_segment = f"/{fields.last_segment(place_url).lower()}/"
        return list(
            Counter(
                url
                for url in self._targets(page_url or place_url)
                if path_segment in urlsplit(url).path.lower()
            )
        )

    def _visited(self, links):
        return [
            url
            for link in links
            for url in self._companies_on(link[2])
            if url in self._pages
        ]

    def _lines(self, links, keeps_unknown=False):
        visited_urls = [
            url for url in self._visited(links) if self._records[url]["postcode"]
        ]
        export_urls = [
            url
            for url in visited_urls
            if keeps_unknown or self._records[url]["postcode"] in self._keys
        ]
        urls_by_dedup_key = group_by(
            export_urls,
            lambda url: (
                self._records[url]["postcode"],
                (self._records[url]["name"] or "").lower(),
            ),
        )
        return [
            (
                row_number,
                url,
                *(self._records[url][column] or "n.v.t." for column in EXPORT_COLUMNS),
            )
            for row_number, (url, *_) in enumerate(urls_by_dedup_key.values(), 1)
        ]

    def _survivors(self, urls):
        postcodes = [
            self._records[url]["postcode"] for url in urls if url in self._pages
        ]
        return (
            len(postcodes),
            sum(map(bool, postcodes)),
            sum(postcode in self._keys for postcode in postcodes),
        )

    def place_links(self):
        return [link for root in self._roots for link in self._places_of(root)]

    def company_links(self):
        return [
            (place_url, url, rank)
            for place_url in self._fetched_places()
            for rank, url in enumerate(self._companies_on(place_url), 1)
        ]

    def crawl_visits(self):
        return [
            (
                root,
                position,
                rank,
                place_url,
                province,
                url,
                self._current[url]["fetch_id"],
            )
            for root, position, place_url, _, province in self.place_links()
            for rank, url in enumerate(self._companies_on(place_url), 1)
            if url in self._pages
        ]

    def crawl_match_export(self):
        return [
            (root, *row)
            for root in self._roots
            for row in self._lines(self._places_of(root))
        ]

    def crawl_runs_export(self):
        province_by_spelling = {
            spelling: province for _, province, spelling in self._spellings
        }
        for run in self._rows("crawl_runs"):
            selected_provinces = {
                province_by_spelling.get(token.strip(), token.strip())
                for token in (run["provinces"] or "").lower().split(",")
            }
            links = [
                link
                for link in self._places_of(run["root_url"])
                if not run["provinces"] or link[4] in selected_provinces
            ]
            links = [link for link in links if link[2] in self._pages][
                : max(run["max_places"] or 0, 0) or None
            ]
            for row_number, _, *values in self._lines(links, run["no_dataset_filter"]):
                yield run["run_id"], row_number, *values

    def crawl_province_files(self):
        for province, links in group_by(
            self.place_links(), lambda link: link[4]
        ).items():
            for row_number, _, *values in self._lines(links) if province else []:
                yield province.replace("-", "_") + "_manege.csv", row_number, *values

    def key_list_crawl_export(self):
        all_rows = self._lines(self.place_links(), keeps_unknown=True)
        for file_id, key_rows in group_by(
            self.inbox_key_lists(), lambda row: row[0]
        ).items():
            keys = {row[3] for row in key_rows}
            for row_number, (_, *values) in enumerate(
                (row for row in all_rows if row[2] in keys), 1
            ):
                yield file_id, row_number, *values

    def company_dataset_tag(self):
        for url in set(self._visited(self.place_links())):
            if postcode := self._records[url]["postcode"]:
                yield url, postcode, self._records[url]["name"], "NOT-" * (
                    postcode not in self._keys
                ) + "IN-DATASET"

    def place_hit_counts(self):
        for place_url in self._fetched_places():
            urls = self._companies_on(place_url)
            yield place_url, len(urls), *self._survivors(urls), urls[:3]

    def crawl_funnel(self):
        for root in self._roots:
            links = list(self._places_of(root))
            rows, fetched_count = self._lines(links), sum(
                link[2] in self._pages for link in links
            )
            visit_counts = self._survivors(self._visited(links))
            yield root, root in self._pages, len(
                links
            ), fetched_count, *visit_counts, len(rows), len({row[2] for row in rows})

    def rescued_from_cards(self):
        first_card_by_url = {}
        for place_url in sorted(self._fetched_places()):
            company_urls = set(self._companies_on(place_url))
            for url, name, postcode in fields.extract_marked_cards(
                self._pages[place_url], DIRECTORY_ORIGIN
            ):
                if (
                    postcode
                    and url in company_urls
                    and not self._records.get(url, {}).get("postcode")
                ):
                    reason = "no_postcode" if url in self._pages else "page_missing"
                    first_card_by_url.setdefault(
                        url,
                        (
                            url,
                            place_url,
                            reason,
                            name,
                            postcode,
                            postcode in self._keys,
                        ),
                    )
        return first_card_by_url.values()

    def crawl_frontier(self):
        page_types = {link[1]: "company" for link in self.company_links()}
        page_types |= {link[2]: "place" for link in self.place_links()}
        attempts = group_by(self._log("crawl_pages"), lambda row: row["url"])
        for url, page_type in (page_types | dict.fromkeys(self._roots, "root")).items():
            if not attempts[url]:
                yield url, page_type, 0, None, None, "new"
            elif url not in self._pages:
                status = attempts[url][-1]["http_status"]
                fetched_at = attempts[url][-1]["fetched_at"]
                yield url, page_type, len(attempts[url]), status, fetched_at, (
                    "gone" if status in (404, 410) else "retry"
                )

    def crawl_depth(self):
        outlinks, nearest_roots = {url: self._targets(url) for url in self._pages}, {}
        for root in set(self._roots) & set(outlinks):
            frontier, visited = {root}, {root}
            for depth in count():
                nearest_roots |= {
                    url: min(nearest_roots.get(url, (depth, root)), (depth, root))
                    for url in frontier
                }
                frontier = {
                    neighbor
                    for url in frontier
                    for neighbor in outlinks[url]
                    if neighbor in outlinks
                } - visited
                visited |= frontier
                if not frontier:
                    break
        return [(url, *nearest_roots.get(url, (None, None))) for url in self._pages]

    def paged_listing_walk(self):
        for place_url in self._fetched_places():
            visited, page_url, first_page_by_url = [], place_url, {}
            while page_url in self._pages and page_url not in visited:
                visited.append(page_url)
                first_page_by_url = (
                    dict.fromkeys(
                        self._companies_on(place_url, page_url),
                        (len(visited), page_url),
                    )
                    | first_page_by_url
                )
                next_links = [
                    link
                    for link in self._pages[page_url].links()
                    if link.attributes.get("rel") == "next"
                ]
                page_url = (
                    fields.target(next_links[0], DIRECTORY_ORIGIN)
                    if next_links
                    else None
                )
            yield from (
                (place_url, url, *first_page)
                for url, first_page in first_page_by_url.items()
            )


class _Members(_Tables):
    @cached_property
    def _members(self):
        return {
            row["url"]: fields.member(parse(row["html"]))
            for row in self._good("member_pages")
        }

    @cached_property
    def _outcomes(self):
        searches = sorted(
            self._rows("search_pages"),
            key=lambda row: (row["searched_at"], row["search_id"]),
        )
        return {row["search_text"]: (None, "error", None) for row in searches} | {
            row["search_text"]: (
                row["search_id"],
                *fields.parse_search_result(parse(row["html"])),
            )
            for row in searches
            if row["html"] is not None
        }

    def search_outcomes(self):
        return [
            (search_text, *outcome) for search_text, outcome in self._outcomes.items()
        ]

    def member_details(self):
        return [(url, *member.values()) for url, member in self._members.items()]

    def member_lookup_export(self):
        for row in filter(
            lambda row: row["postcode_laden"], self._rows("load_locations")
        ):
            search_text = row["postcode_laden"].strip().upper()
            _, status, url = self._outcomes.get(search_text, (None, "error", None))
            member = self._members.get(url, {"name": None})
            if status == "link" and member["name"] is None:
                status = "error"
            elif status == "link":
                status = (
                    "found"
                    if member["postcode"] == search_text.replace(" ", "")
                    else "mismatch"
                )
            output = member if status == "found" else {"name": NOTICES[status]}
            yield row["row_id"], search_text, status, *(
                output.get(column) or ""
                for column in ("name", "street", "town", "phone")
            )

    def lookup_worklist(self):
        failed_rows = (row for row in self.member_lookup_export() if row[2] == "error")
        for search_text, rows in group_by(failed_rows, lambda row: row[1]).items():
            _, outcome, url = self._outcomes.get(search_text, (None, None, None))
            page_error = "page_unreadable" if url in self._members else "page_missing"
            cause = {
                None: "not_searched",
                "error": "search_failed",
                "link": page_error,
            }[outcome]
            yield search_text, cause, url, len(rows), min(row[0] for row in rows)

    def overlooked_members(self):
        html_by_search_id = {
            row["search_id"]: row["html"] for row in self._rows("search_pages")
        }
        for search_text, (search_id, outcome, _) in self._outcomes.items():
            result_urls = (
                dict.fromkeys(
                    fields.extract_member_urls(parse(html_by_search_id[search_id]))
                )
                if outcome == "link"
                else []
            )
            matches = [
                (
                    search_text,
                    rank,
                    url,
                    *(member[column] for column in ("name", "street", "town", "phone")),
                )
                for rank, url in enumerate(result_urls, 1)
                if (member := self._members.get(url))
                and member["name"] is not None
                and member["postcode"] == search_text.replace(" ", "")
            ]
            yield from (row for row in matches[:1] if row[1] > 1)

    def stream_search_member_join(self):
        fetches_by_url = group_by(self._good("member_pages"), lambda row: row["url"])
        for search in {
            row["search_id"]: row for row in self._rows("search_pages")
        }.values():
            for fetch in fetches_by_url[
                fields.parse_search_result(parse(search["html"] or ""))[1]
            ]:
                if (
                    timedelta(0)
                    <= fetch["fetched_at"] - search["searched_at"]
                    <= timedelta(minutes=10)
                ):
                    member = fields.member(parse(fetch["html"]))
                    search_text = search["search_text"]
                    postcode_matches = member["postcode"] == search_text.replace(
                        " ", ""
                    )
                    yield search["search_id"], fetch["fetch_id"], search_text, member[
                        "name"
                    ], member["postcode"], postcode_matches


class _Inbox(_Tables):
    def _files(self, suffix, separator):
        for file in self._rows("inbox_files"):
            if file["file_name"].endswith(suffix):
                # The csv module treats a bare CR as a line terminator, so replace it with a placeholder while parsing.
                body = re.sub(
                    "\r(?!\n)",
                    "\x01",
                    (file["body"] or "").removeprefix("\N{BYTE ORDER MARK}"),
                )
                parsed_rows = filter(
                    None, csv.reader(re.findall(".*\n|.+", body), delimiter=separator)
                )
                header, *records = [
                    [value.replace("\x01", "\r") for value in row]
                    for row in parsed_rows
                ] or [[]]
                if separator == ",":
                    missing_columns = [
                        column for column in DIRECTORY_HEADER if column not in header
                    ]
                else:
                    missing_columns = (
                        [] if "postcode" in "\n".join(header).lower() else ["postcode"]
                    )
                yield file, header, missing_columns, records

    def _usable_records(self, suffix, separator):
        for file, header, missing_columns, records in self._files(suffix, separator):
            for row_number, row in enumerate(records, 1):
                if not missing_columns and len(row) <= len(header):
                    padded_row = row + [""] * (len(header) + 1)
                    yield file, row_number, header, [
                        None if value in NULL_TOKENS else value for value in padded_row
                    ]

    def inbox_header_check(self):
        return [
            (
                file["file_id"],
                file["file_name"],
                file_type,
                header,
                missing_columns,
                not missing_columns,
            )
            for file_type, suffix, separator in (
                ("directory", "_manege.csv", ","),
                ("locations", "_locaties.csv", ";"),
            )
            for file, header, missing_columns, _ in self._files(suffix, separator)
        ]

    def inbox_directory_rows(self):
        for file, row_number, header, row in self._usable_records("_manege.csv", ","):
            values = (row[header.index(column)] for column in DIRECTORY_HEADER)
            yield file["file_id"], row_number, file["file_name"], *values

    def inbox_location_rows(self):
        for file, row_number, header, row in self._usable_records("_locaties.csv", ";"):
            keywords = ("postcode", "naam", "straat", "plaats", "tel")
            values = (
                next(
                    (
                        value
                        for column, value in zip(header, row)
                        if keyword in column.lower()
                    ),
                    None,
                )
                for keyword in keywords
            )
            yield file["file_id"], row_number, *values, row[1]

    def inbox_enrich_export(self):
        directory_by_postcode = group_by(
            self.inbox_directory_rows(), lambda row: pc6(row[3]) or "invalid"
        )
        for file_id, row_number, postcode, *_ in self.inbox_location_rows():
            candidates = directory_by_postcode[pc6(postcode)]
            best_match = min(
                candidates,
                key=lambda row: (row[4] is None, row[4], row[2], row[:2]),
                default=[None] * 8,
            )
            company_number = best_match[7] and best_match[7].removesuffix(".0").strip()
            yield file_id, row_number, postcode, pc6(postcode), best_match[
                0
            ], *best_match[4:7], company_number

    def inbox_key_lists(self):
        for file in self._rows("inbox_files"):
            lines = re.split(
                "\r?\n", (file["body"] or "").removeprefix("\N{BYTE ORDER MARK}")
            )
            header_seen = False
            for line_number, line in enumerate(
                lines if file["file_name"].endswith("_postcodes.csv") else [], 1
            ):
                if header_seen and line.strip():
                    yield file["file_id"], line_number, line, pc6(line), pc6(
                        line
                    ) and pc6(line) not in self._keys
                header_seen |= line.strip().lower() == "postcodes"


class BruteForceReference(_Crawl, _Members, _Inbox):
    def name_match(self):
        def get_normalized_names(table, postcode_col, name_col):
            normalized = {
                (
                    pc6(row[postcode_col]),
                    collapse_whitespace(row[name_col] or "").lower(),
                )
                for row in self._rows(table)
            }
            return [
                (key, name)
                for key, name in normalized
                if key and name not in ("", "n.v.t.")
            ]

        candidates_by_postcode = group_by(
            get_normalized_names("directory_entries", "postcode", "naam_manege"),
            lambda pair: pair[0],
        )
        for key, input_name in get_normalized_names(
            "load_locations", "postcode_laden", "naam_stal"
        ):
            best_match, similarity = find_closest_match(
                input_name, [name for _, name in candidates_by_postcode[key]]
            )
            yield key, input_name, best_match, similarity, (similarity or 0) >= 0.75

    def enrich_end_to_end(self):
        directory_rows = sorted(
            self.crawl_province_files(),
            key=lambda record: (record[3], record[:2]),
            reverse=True,
        )
        directory_by_postcode = {
            record[2]: (*record[3:6], None, record[6]) for record in directory_rows
        }
        lookup_rows = sorted(self.member_lookup_export(), reverse=True)
        lookup_by_postcode = {
            record[1].replace(" ", ""): (*record[3:], None)
            for record in lookup_rows
            if not record[3].startswith(tuple(NOTICES.values()))
        }
        for row in self._rows("load_locations"):
            row_id, postcode, _, _, *original_values, company_number = row.values()
            sources = {
                "own": (*original_values, (company_number or "").removesuffix(".0")),
                "directory": directory_by_postcode.get(pc6(postcode), [None] * 5),
                "lookup": lookup_by_postcode.get(
                    (postcode or "").replace(" ", "").upper().strip(), [None] * 5
                ),
            }
            coalesced = [
                next(
                    (
                        (values[i], source)
                        for source, values in sources.items()
                        if (values[i] or "").strip()
                    ),
                    (None, "none"),
                )
                for i in range(5)
            ]
            yield row_id, pc6(postcode), *(value for value, _ in coalesced), coalesced[
                0
            ][1]
