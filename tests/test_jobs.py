"""File-to-file tests of the batch jobs against a small mock site. All test data is synthetic."""

import codecs
import json
from types import SimpleNamespace

import pytest

from placefill import cli
from placefill.errors import InputError, OutputError
from placefill.jobs import crawl, end_to_end, enrich, inbox, members, pages
from placefill.plans import enrichment
from placefill.sources import inputs, outputs
from placefill.sources.scratch import materialize
from tests import odd_tables
from tests.helpers import (
    DIRECTORY_HEADER,
    assert_rows_equal,
    read_csv_output,
    list_part_files,
    write_file,
)
from tests.odd_tables import DIRECTORY_ORIGIN, MEMBER_ORIGIN, START_TIME

HEADER = ",".join(DIRECTORY_HEADER)
LOCATION_HEADER = [
    "Nr",
    "POSTCODE_LADEN",
    "Naam stal",
    "Straat + huisnummer",
    "Plaats",
    "tel. nummer",
    "KVK nummer",
]
LOCATIONS_CSV = f"""{";".join(LOCATION_HEADER)}
1;1000 aa;; ;Eigen;;7.0
2;2000BB;n.v.t.;;;;
3;3000CC;;;;;
4;1234; ;;;;
5;;;;;;
"""
ROK_ROW = ["1000AA", "Stal Rok", "Rokweg 1", "Rokdam", "01234567"]
ZILT_ROW = ["2000BB", "Zilt, vof", "Pad 2", "Zilthoek", "n.v.t."]
ELDERS_ROW = ["9000ZZ", "Elders", "Laan 3", "Zilthoek", "n.v.t."]


def company(postcode, name, street, town, contact):
    return f"<h1>{name}</h1><div>Hoofdvestiging</div>{street}<br>{postcode} {town}<p>KVK nummer {contact}</p>"


@pytest.fixture
def site(tmp_path):
    html_by_path = {
        "/paarden": (
            '<h2>Noord Rok</h2><a href="/in/rokdam"></a><h2>Zilt</h2><a href="/in/weg"></a><a href="/in/zilthoek"></a>'
        ),
        "/in/rokdam": '<a href="/rokdam/rok"></a><a href="/rokdam/rok?again"></a><a href="/rokdam/lost"></a>',
        "/in/zilthoek": '<a href="/zilthoek/zilt"></a><a href="/zilthoek/elders"></a>',
        "/rokdam/rok": company(*ROK_ROW),
        "/rokdam/rok?again": company(
            "1000AA", "STAL ROK", "Anders 9", "Rokdam", "07654321"
        ),
        "/zilthoek/zilt": company(*ZILT_ROW),
        "/zilthoek/elders": company(*ELDERS_ROW),
    }
    fetches = [
        (i, DIRECTORY_ORIGIN + path, START_TIME, 200, html)
        for i, (path, html) in enumerate(html_by_path.items())
    ]
    member_html = "<h1>Lid</h1><address>Dijk 4<br>3000 CC Oud Dijkdam</address><a href=tel:1>010-1234567</a>"
    tables = {
        "crawl_pages": [
            *fetches,
            (99, f"{DIRECTORY_ORIGIN}/in/weg", START_TIME, 404, None),
        ],
        "crawl_runs": [
            (1, f"{DIRECTORY_ORIGIN}/paarden", "zilt", 0, True),
            (2, f"{DIRECTORY_ORIGIN}/nooit", None, None, None),
        ],
        "search_pages": [
            (i, postcode, START_TIME, "<a href=/fnrs-bedrijven/lid>")
            for i, postcode in enumerate(["3000CC", "2000BB"])
        ],
        "member_pages": [
            (1, f"{MEMBER_ORIGIN}/fnrs-bedrijven/lid", START_TIME, 200, member_html)
        ],
        "province_variants": odd_tables.SPELLING_VARIANTS,
    }
    paths = [
        odd_tables.write_table(tmp_path / f"{table}.parquet", table, rows)
        for table, rows in tables.items()
    ]
    return SimpleNamespace(
        **dict(
            zip(
                ["pages", "runs", "searches", "member_pages", "spellings"],
                paths,
                strict=True,
            )
        ),
        locations=write_file(tmp_path / "locations.csv", LOCATIONS_CSV),
        out=tmp_path / "out",
    )


def starts_with_bom(folder):
    return all(
        part.read_bytes().startswith(codecs.BOM_UTF8)
        for part in list_part_files(folder)
    )


class TestCrawl:
    def test_writes_one_file_per_root_and_reports_missing_root(self, spark, site):
        result = crawl.crawl_roots(
            spark, site.pages, site.runs, site.locations, str(site.out)
        )
        assert result.report == {
            "postcodes_loaded": 3,
            "records_written": 2,
            "failed_roots": 1,
        }
        assert "no stored page" in result.error
        status_by_url = {
            url: (folder, status)
            for url, folder, status in read_csv_output(site.out / "status")[1]
        }
        assert status_by_url[f"{DIRECTORY_ORIGIN}/nooit"][1] == "failed: no root page"
        folder = (
            site.out
            / "records"
            / f"root={status_by_url[f'{DIRECTORY_ORIGIN}/paarden'][0]}"
        )
        assert read_csv_output(folder) == (DIRECTORY_HEADER, [ROK_ROW, ZILT_ROW])
        assert (
            list_part_files(folder)[0]
            .read_bytes()
            .startswith(f"{HEADER}\r\n{','.join(ROK_ROW)}\r\n".encode())
        )

    def test_compacted_pages_can_replace_both_fetch_logs(self, spark, site, tmp_path):
        compacted_path = str(tmp_path / "compacted")
        lookups_path = str(tmp_path / "lookups")
        pages.compact_pages(spark, site.pages, site.member_pages, compacted_path)
        crawl.crawl_one(
            spark,
            compacted_path,
            f"{DIRECTORY_ORIGIN}/paarden",
            site.locations,
            site.spellings,
            str(site.out),
        )
        assert read_csv_output(site.out) == (DIRECTORY_HEADER, [ROK_ROW, ZILT_ROW])
        members.look_up_members(
            spark, site.locations, site.searches, compacted_path, lookups_path
        )
        assert read_csv_output(lookups_path)[1][2][:2] == ["3000CC", "Lid"]
        with pytest.raises(InputError, match="fetch log"):
            crawl.plan_next_fetches(
                spark, compacted_path, site.runs, str(tmp_path / "next")
            )

    def test_root_without_matches_writes_header_only(self, spark, site, tmp_path):
        crawl.crawl_roots(
            spark,
            site.pages,
            site.runs,
            write_file(tmp_path / "none.csv", "postcode"),
            str(site.out),
        )
        assert [
            read_csv_output(folder) for folder in site.out.glob("records/root=*")
        ] == [(DIRECTORY_HEADER, [])]

    def test_crawls_each_postcode_list_separately(self, spark, site, tmp_path):
        postcode_lists = {
            "a": "2000BB\n\nPostcodes\n9000 zz\n1000AA\n1000aa\n?",
            "b": "postcodes\n5000XX",
            "c": "1000AA",
        }
        for name, content in postcode_lists.items():
            write_file(tmp_path / "lists" / f"{name}_postcodes.csv", content)
        result = crawl.crawl_key_lists(
            spark, site.pages, site.runs, str(tmp_path / "lists"), str(site.out)
        )
        assert result.report == {
            "lists": 3,
            "records_written": 2,
            "lists_without_header": 1,
            "failed_roots": 1,
        }
        assert "1 lists have no header" in result.error
        summary_rows = sorted(
            read_csv_output(site.out / "lists")[1], key=lambda row: row[1]
        )
        assert [row[2:] for row in summary_rows] == [
            ["true", "2", "2"],
            ["true", "1", "0"],
            ["false", "0", "0"],
        ]
        matched_dir, unmatched_dir, skipped_dir = (
            site.out / "records" / f"file_id={row[0]}" for row in summary_rows
        )
        assert read_csv_output(matched_dir) == (DIRECTORY_HEADER, [ROK_ROW, ELDERS_ROW])
        assert read_csv_output(unmatched_dir) == (DIRECTORY_HEADER, [])
        assert not skipped_dir.exists()

    def test_run_with_missing_root_fails_without_blocking_other_runs(self, spark, site):
        result = crawl.crawl_runs(
            spark, site.pages, site.runs, site.locations, site.spellings, str(site.out)
        )
        assert result.report["failed_runs"] == 1
        assert read_csv_output(site.out / "records" / "run_id=1") == (
            DIRECTORY_HEADER,
            [ZILT_ROW, ELDERS_ROW],
        )

    @pytest.mark.parametrize(
        ("options", "lines"),
        [
            ({"max_places": 1}, [ROK_ROW]),
            (
                {"max_places": 2, "no_dataset_filter": True},
                [ROK_ROW, ZILT_ROW, ELDERS_ROW],
            ),
            ({"provinces": " NOORD-ROK,nergens"}, [ROK_ROW]),
            ({"provinces": "nergens"}, []),
        ],
    )
    def test_crawl_one_applies_options(self, spark, site, options, lines):
        crawl.crawl_one(
            spark,
            site.pages,
            f"{DIRECTORY_ORIGIN}/paarden",
            site.locations,
            site.spellings,
            str(site.out),
            **options,
        )
        assert read_csv_output(site.out) == (DIRECTORY_HEADER, lines)

    def test_crawl_one_rejects_missing_root(self, spark, site):
        with pytest.raises(InputError, match="nooit"):
            crawl.crawl_one(
                spark,
                site.pages,
                f"{DIRECTORY_ORIGIN}/nooit",
                site.locations,
                site.spellings,
                str(site.out),
            )

    def test_rejects_locations_without_postcode_column(self, spark, site, tmp_path):
        locations_path = write_file(tmp_path / "other.csv", "Nr;PC\n1;1000AA\n")
        with pytest.raises(InputError, match="postcode"):
            crawl.crawl_roots(
                spark, site.pages, site.runs, locations_path, str(site.out)
            )

    def test_rerunning_one_province_overwrites_only_its_file(
        self, spark, site, tmp_path
    ):
        crawl.crawl_provinces(
            spark, site.pages, site.runs, site.locations, site.spellings, str(site.out)
        )
        original_part_files = list_part_files(site.out / "noord_rok_manege.csv")
        assert read_csv_output(site.out / "zilt_manege.csv") == (
            DIRECTORY_HEADER,
            [ZILT_ROW],
        )

        new_locations_path = write_file(tmp_path / "other.csv", "postcode\n9000ZZ\n")
        crawl.crawl_provinces(
            spark,
            site.pages,
            site.runs,
            new_locations_path,
            site.spellings,
            str(site.out),
            provinces="Zilt",
        )
        assert read_csv_output(site.out / "zilt_manege.csv")[1] == [ELDERS_ROW]
        assert read_csv_output(site.out / "noord_rok_manege.csv")[1] == [ROK_ROW]
        assert list_part_files(site.out / "noord_rok_manege.csv") == original_part_files

    def test_rejects_path_traversal_in_province_name(self, spark, site, tmp_path):
        spellings_path = odd_tables.write_table(
            tmp_path / "odd.parquet", "province_variants", [("zilt", "../zilt", 1)]
        )
        with pytest.raises(InputError, match="file name"):
            crawl.crawl_provinces(
                spark,
                site.pages,
                site.runs,
                site.locations,
                spellings_path,
                str(site.out),
            )

    def test_fetch_list_excludes_urls_that_returned_404(self, spark, site):
        crawl.plan_next_fetches(spark, site.pages, site.runs, str(site.out))
        assert sorted(row[0] for row in read_csv_output(site.out)[1]) == [
            f"{DIRECTORY_ORIGIN}/nooit",
            f"{DIRECTORY_ORIGIN}/rokdam/lost",
        ]


class TestEnrichment:
    def test_enriches_locations_from_province_files(self, spark, site, tmp_path):
        provinces_path = str(tmp_path / "provinces")
        crawl.crawl_provinces(
            spark, site.pages, site.runs, site.locations, site.spellings, provinces_path
        )
        result = enrich.enrich_from_directory(
            spark, site.locations, provinces_path, str(site.out)
        )
        assert result.report == {
            "rows_read": 5,
            "directory_postcodes": 2,
            "rows_written": 5,
        }
        header, rows = read_csv_output(site.out, ";")
        assert header == [
            *LOCATION_HEADER,
            "pc6",
            "dir_name",
            "dir_street",
            "dir_town",
            "dir_kvk_nummer",
        ]
        assert [row[7:] for row in rows] == [
            ROK_ROW,
            ZILT_ROW,
            ["3000CC", "", "", "", ""],
            [""] * 5,
            [""] * 5,
        ]

        enrich.enrich_from_directory(
            spark, str(site.out), provinces_path, str(tmp_path / "again")
        )
        column_names = read_csv_output(tmp_path / "again", ";")[0]
        assert len(set(column_names)) == len(column_names) == 17

    def test_fills_missing_values_from_lookup_output(self, spark, site, tmp_path):
        lookups_path = str(tmp_path / "lookups")
        result = members.look_up_members(
            spark, site.locations, site.searches, site.member_pages, lookups_path
        )
        assert result.report["postcodes_searched"] == 4
        assert starts_with_bom(lookups_path)
        assert read_csv_output(lookups_path) == (
            DIRECTORY_HEADER,
            [
                ["1000 AA", "Fout", "", "", ""],
                ["2000BB", "Geen FNRS-bedrijf (postcode mismatch)", "", "", ""],
                ["3000CC", "Lid", "Dijk 4", "Dijkdam", "010-1234567"],
                ["1234", "Fout", "", "", ""],
            ],
        )

        enrich.fill_from_lookups(
            spark, site.locations, lookups_path, str(site.out), strict=True
        )
        assert starts_with_bom(site.out)
        assert read_csv_output(site.out, ";") == (
            LOCATION_HEADER,
            [
                ["1", "1000 aa", "", "", "Eigen", "", "7"],
                ["2", "2000BB", "n.v.t.", "", "", "", ""],
                ["3", "3000CC", "Lid", "Dijk 4", "Dijkdam", "010-1234567", ""],
                ["4", "1234", "", "", "", "", ""],
                ["5", "", "", "", "", "", ""],
            ],
        )

    def test_worklist_is_valid_lookup_input(self, spark, site, tmp_path):
        worklist_path = str(tmp_path / "worklist")
        members.plan_next_searches(
            spark, site.locations, site.searches, site.member_pages, worklist_path
        )
        result = members.look_up_members(
            spark, worklist_path, site.searches, site.member_pages, str(site.out)
        )
        assert_rows_equal(result.rows.select("postcode"), [("1000 AA",), ("1234",)])

    def test_duplicate_lookup_keys_are_reported_or_rejected_in_strict_mode(
        self, spark, site, tmp_path
    ):
        lookups_path = write_file(
            tmp_path / "lookups.csv",
            f"{HEADER}\n3000CC,Fout\n3000 cc,Zeerste\n3000CC,Andere\n",
        )
        assert (
            enrich.fill_from_lookups(
                spark, site.locations, lookups_path, str(site.out)
            ).report["repeated_keys"]
            == 1
        )
        assert read_csv_output(site.out, ";")[1][2][2] == "Zeerste"
        with pytest.raises(InputError, match="3000CC"):
            enrich.fill_from_lookups(
                spark, site.locations, lookups_path, str(site.out), strict=True
            )

    def test_audit_lists_contradicted_and_missed_matches(self, spark, site, tmp_path):
        entries_csv = "1000AA,A,,,01234567\n1000AA,B,,,010-1234567\n"
        write_file(tmp_path / "provinces" / "a_manege.csv", f"{HEADER}\n{entries_csv}")
        loads_csv = "postcode;tel;kvk\n1000AA;;1234567.0\n1000AA;+31101234567;\n?;;01234567\n1000AA;0101234567;999999\n;;"
        locations_path = write_file(tmp_path / "loads.csv", loads_csv)
        report = enrich.audit_enrichment(
            spark, locations_path, str(tmp_path / "provinces"), str(site.out)
        ).report
        assert report == {
            "rows_to_correct": 2,
            "confirmed": 1,
            "contradicted": 1,
            "missed": 1,
            "unknown": 1,
        }
        assert {row[0]: row[-1] for row in read_csv_output(site.out, ";")[1]} == {
            "2": "contradicted",
            "3": "missed",
        }

    def test_fill_rejects_missing_required_column(self, spark, site, tmp_path):
        locations_path = write_file(
            tmp_path / "other.csv", "postcode;naam;straat;plaats\n"
        )
        with pytest.raises(InputError, match="'tel'"):
            enrich.fill_from_lookups(
                spark,
                locations_path,
                write_file(tmp_path / "l.csv", HEADER),
                str(site.out),
            )


class TestEndToEnd:
    FINAL = (
        ["1", "1000AA", "Stal Rok", "Rokweg 1", "Eigen", "", "7", "directory"],
        ["2", "2000BB", "n.v.t.", "Pad 2", "Zilthoek", "", "n.v.t.", "own"],
        ["3", "3000CC", "Lid", "Dijk 4", "Dijkdam", "010-1234567", "", "lookup"],
        ["4", "", "", "", "", "", "", "none"],
        ["5", "", "", "", "", "", "", "none"],
    )

    @pytest.fixture
    def run(self, spark, site, tmp_path):
        paths = (
            site.locations,
            site.pages,
            site.runs,
            site.spellings,
            site.searches,
            site.member_pages,
        )
        return lambda: end_to_end.enrich_end_to_end(
            spark, *paths, str(tmp_path / "work"), str(site.out)
        ).report

    def test_restart_reuses_completed_stages_and_reruns_partially_written_stage(
        self, run, site, monkeypatch
    ):
        original_write_csv = outputs.write_csv

        def interrupt_enrichment_write(df, path, *args, **kwargs):
            if "/enriched-" in path:
                original_write_csv(df.limit(1), path)
                raise KeyboardInterrupt
            return original_write_csv(df, path, *args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(outputs, "write_csv", interrupt_enrichment_write)
            run()
        report = run()
        assert "provinces" in report["reused_stages"]
        assert "enriched" not in report["reused_stages"]
        assert (
            len(read_csv_output(f"{report['stage_folders']['enriched']}/csv", ";")[1])
            == 5
        )
        assert sorted(read_csv_output(site.out, ";")[1]) == list(self.FINAL)
        assert starts_with_bom(site.out)
        assert run()["reused_stages"] == ["provinces", "enriched", "lookups"]

    def test_enriched_stage_output_is_input_to_fill_job_and_final_stage(
        self, spark, run, site, tmp_path
    ):
        enriched_path, lookups_path = (
            f"{folder}/csv"
            for stage, folder in run()["stage_folders"].items()
            if stage != "provinces"
        )
        assert read_csv_output(enriched_path, ";")[0][:7] == LOCATION_HEADER
        assert (
            enrich.fill_from_lookups(
                spark, enriched_path, lookups_path, str(tmp_path / "filled")
            ).report["rows_written"]
            == 5
        )
        corrected_df = materialize(
            inputs.read_locations(spark, enriched_path).replace("Stal Rok", "Verbeterd")
        )
        outputs.write_csv(corrected_df, enriched_path, ";")
        run()
        assert sorted(read_csv_output(site.out, ";")[1])[0][2] == "Verbeterd"

    def test_changed_input_reruns_dependent_stages(self, run, site, tmp_path):
        run()
        odd_tables.write_table(tmp_path / "search_pages.parquet", "search_pages", [])
        assert run()["reused_stages"] == ["provinces", "enriched"]
        assert sorted(read_csv_output(site.out, ";")[1])[2][-1] == "none"

    def test_built_in_provinces_do_not_require_variants_table(
        self, spark, site, tmp_path
    ):
        paths = (
            site.locations,
            site.pages,
            site.runs,
            "nl",
            site.searches,
            site.member_pages,
        )
        report = end_to_end.enrich_end_to_end(
            spark, *paths, str(tmp_path / "work"), str(site.out)
        ).report
        assert read_csv_output(
            f"{report['stage_folders']['provinces']}/csv/utrecht_manege.csv"
        ) == (DIRECTORY_HEADER, [])

    def test_raises_on_row_count_mismatch(self, run, monkeypatch):
        original_best_values = enrichment.best_values
        monkeypatch.setattr(
            enrichment,
            "best_values",
            lambda df: original_best_values(df).filter("row_id > 1"),
        )
        with pytest.raises(OutputError, match="Read 5 locations but wrote 4"):
            run()


class TestInbox:
    @pytest.fixture
    def folder(self, tmp_path):
        files = {
            "week 1/a_manege.csv": f"{HEADER}\n{','.join(ROK_ROW)}\n2000BB,Te,veel,cellen,in,rij\n",
            "week 1/b_manege.csv": "Postcode,Naam manege\n2000BB,Half\n",
            "a_locaties.csv": "Nr;Postcode\n1;1000 AA\n2;2000BB\n",
            "a_postcodes.csv": "Titel\n\nPostcodes\n1000AA\n8000 xx\n",
            "b_postcodes.csv": "8000XX\n",
        }
        for name, content in files.items():
            write_file(tmp_path / "in box" / name, content)
        return str(tmp_path / "in box")

    def test_quarantines_invalid_files_and_records_with_reason(
        self, spark, folder, site
    ):
        report = inbox.enrich_inbox(spark, folder, str(site.out)).report
        assert report == {"rows_written": 2, "rejected_files": 1, "rejected_records": 1}
        assert [row[5] for row in read_csv_output(site.out / "enriched", ";")[1]] == [
            "Stal Rok",
            "",
        ]
        assert_rows_equal(
            spark.read.parquet(str(site.out / "quarantine")).select(
                "file_name", "record", "reason"
            ),
            [
                (
                    "week 1/a_manege.csv",
                    "2000BB,Te,veel,cellen,in,rij",
                    "more cells than the header",
                ),
                (
                    "week 1/b_manege.csv",
                    None,
                    "missing columns: " + ", ".join(DIRECTORY_HEADER[2:]),
                ),
            ],
        )

    def test_rejected_files_are_listed(self, spark, folder, site):
        inbox.check_inbox(spark, folder, str(site.out))
        assert [row[1:] for row in read_csv_output(site.out)[1]] == [
            ["week 1/b_manege.csv", "directory", " | ".join(DIRECTORY_HEADER[2:])]
        ]

    def test_lists_without_a_header_are_reported(self, spark, folder, site):
        report = inbox.read_key_lists(
            spark, folder, site.locations, str(site.out)
        ).report
        assert report == {"lists_without_header": 1, "lines": 2, "new_lines": 1}


class TestCommandLine:
    def test_prints_metrics_and_returns_partial_failure_exit_code(
        self, spark, site, capsys
    ):
        options = [
            "--pages",
            site.pages,
            "--roots",
            site.runs,
            "--locations",
            site.locations,
            "--output",
            str(site.out),
        ]
        assert (
            cli.main(["crawl-roots", *options, "--site", DIRECTORY_ORIGIN])
            == cli.EXIT_PARTIAL_FAILURE
        )
        assert json.loads(capsys.readouterr().out)["records_written"] == 2

    def test_rejected_input_logs_message_without_traceback(
        self, spark, site, tmp_path, caplog
    ):
        options = [
            "--locations",
            site.locations,
            "--directory",
            str(tmp_path),
            "--output",
            str(site.out),
        ]
        assert cli.main(["enrich-from-directory", *options]) == cli.EXIT_REJECTED
        assert "_manege.csv" in caplog.text

    def test_lists_postcodes_from_csv_file(self, spark, site):
        assert (
            cli.main(
                [
                    "list-postcodes",
                    "--locations",
                    site.locations,
                    "--output",
                    str(site.out),
                ]
            )
            == 0
        )
        assert read_csv_output(site.out)[1] == [
            ["1000AA", "1"],
            ["2000BB", "1"],
            ["3000CC", "1"],
        ]

    def test_runs_named_query(self, spark, tiny_dir, site):
        assert (
            cli.main(
                [
                    "query",
                    "--name",
                    "location_key_set",
                    "--data-dir",
                    tiny_dir,
                    "--output",
                    str(site.out),
                ]
            )
            == 0
        )
        assert spark.read.parquet(str(site.out)).columns == ["pc6", "location_rows"]
