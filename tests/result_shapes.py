"""The output schema that consumers of each query rely on. An asterisk marks the columns that form the unique key."""

RESULT_SCHEMAS = {
    "address_match": (
        "*row_id bigint, pc6 string, house_number string, candidates bigint, entry_id bigint, dir_name string"
    ),
    "approx_distinct_postcodes": "*period string, location_rows bigint, postcodes bigint",
    "approx_heavy_postcodes": "*pc6 string, location_rows bigint",
    "approx_key_prefilter": "*pc6 string, entries bigint, maybe_known boolean",
    "approx_similar_names": "*dir_name string, *lookup_name string, similarity double",
    "business_clusters": "*entry_id bigint, business_id bigint, entries bigint",
    "business_register": (
        "*business_id bigint, pc6 string, name string, street string, town string, kvk_nummer string, phone string, "
        "entries bigint, loads bigint"
    ),
    "company_address_block": "*url string, block_lines array<string>, street string, postcode string, town string",
    "company_address_intro": "*url string, street string, postcode string, town string",
    "company_contact": "*url string, phone string, kvk_nummer string, contact string",
    "company_dataset_tag": "*company_url string, postcode string, name string, tag string",
    "company_links": "*place_url string, *company_url string, link_rank bigint",
    "company_name": "*url string, name string, name_source string",
    "company_records": (
        "*url string, fetch_id bigint, name string, street string, postcode string, town string, contact string, "
        "postcode_source string"
    ),
    "contact_classify": "*entry_id bigint, kind string, contact string",
    "coverage_by_area": (
        "*area string, location_rows bigint, postcodes bigint, from_own bigint, from_directory bigint, "
        "from_lookup bigint, unnamed bigint, named_share double"
    ),
    "crawl_depth": "*url string, depth int, root_url string",
    "crawl_frontier": (
        "*url string, kind string, attempts bigint, last_status int, last_fetched_at timestamp, state string"
    ),
    "crawl_funnel": (
        "*root_url string, root_found boolean, places bigint, places_fetched bigint, visits bigint, "
        "with_postcode bigint, in_dataset bigint, written bigint, postcodes bigint"
    ),
    "crawl_match_export": (
        "*root_url string, *line_no bigint, company_url string, postcode string, name string, street string, "
        "town string, contact string"
    ),
    "crawl_province_files": (
        "*file_name string, *line_no bigint, postcode string, name string, street string, town string, contact string"
    ),
    "crawl_runs_export": (
        "*run_id bigint, *line_no bigint, postcode string, name string, street string, town string, contact string"
    ),
    "crawl_visits": (
        "*root_url string, *place_position bigint, *link_rank bigint, place_url string, province string, "
        "company_url string, fetch_id bigint"
    ),
    "current_pages": (
        "*site string, *url string, fetch_id bigint, fetched_at timestamp, html_length bigint, fetches bigint, "
        "failures bigint"
    ),
    "directory_enrich_export": (
        "*row_id bigint, postcode_laden string, loaded_at timestamp, weight_kg bigint, naam_stal string, "
        "straat_huisnummer string, plaats string, tel_nummer string, kvk_nummer string, pc6 string, dir_name string, "
        "dir_street string, dir_town string, dir_kvk_nummer string"
    ),
    "directory_file_stats": (
        "*file_name string, entries bigint, invalid_entries bigint, postcodes bigint, shared_postcodes bigint, "
        "won_postcodes bigint, leading_zero_contacts bigint"
    ),
    "directory_history": (
        "*pc6 string, *name_key string, *version_no bigint, street string, town string, contact string, "
        "valid_from timestamp, valid_to timestamp"
    ),
    "directory_names_joined": "*pc6 string, names string, name_count bigint",
    "directory_one_per_postcode": (
        "*pc6 string, entry_id bigint, file_name string, name string, street string, town string, kvk_nummer string, "
        "entries bigint"
    ),
    "directory_upsert": (
        "*pc6 string, *name_key string, entry_id bigint, name string, street string, town string, contact string, "
        "first_seen timestamp, last_seen timestamp, entries bigint"
    ),
    "enrich_as_of": "*row_id bigint, pc6 string, entry_id bigint, exported_at timestamp, dir_name string",
    "enrich_audit": (
        "*row_id bigint, pc6 string, identifier string, typed_business_id bigint, attached_business_id bigint, "
        "verdict string"
    ),
    "enrich_end_to_end": (
        "*row_id bigint, pc6 string, name string, street string, town string, phone string, kvk_nummer string, "
        "name_source string"
    ),
    "enrich_refresh": (
        "*row_id bigint, pc6 string, change string, old_entry_id bigint, old_name string, new_entry_id bigint, "
        "new_name string"
    ),
    "enrich_two_sources": (
        "*row_id bigint, pc6 string, name string, street string, town string, phone string, kvk_nummer string, "
        "name_source string"
    ),
    "fill_blanks_export": (
        "*row_id bigint, postcode_laden string, loaded_at timestamp, weight_kg bigint, naam_stal string, "
        "straat_huisnummer string, plaats string, tel_nummer string, kvk_nummer string"
    ),
    "inbox_directory_rows": (
        "*file_id bigint, *record_no bigint, file_name string, postcode string, name string, street string, "
        "town string, contact string"
    ),
    "inbox_enrich_export": (
        "*file_id bigint, *record_no bigint, postcode string, pc6 string, dir_file_id bigint, dir_name string, "
        "dir_street string, dir_town string, dir_kvk_nummer string"
    ),
    "inbox_header_check": (
        "*file_id bigint, file_name string, kind string, header array<string>, missing array<string>, "
        "accepted boolean"
    ),
    "inbox_key_lists": "*file_id bigint, *line_no bigint, postcode string, pc6 string, is_new boolean",
    "inbox_location_rows": (
        "*file_id bigint, *record_no bigint, postcode string, name string, street string, town string, phone string, "
        "second_cell string"
    ),
    "key_list_crawl_export": (
        "*file_id bigint, *line_no bigint, company_url string, postcode string, name string, street string, "
        "town string, contact string"
    ),
    "learned_business_match": (
        "*review_id bigint, entry_id bigint, line_id bigint, same_business boolean, score double, predicted boolean"
    ),
    "learned_lookup_priority": "*pc6 string, hit boolean, score double",
    "listing_block_fields": (
        "*url string, *block_no bigint, name string, street string, postcode string, town string, phone string"
    ),
    "listing_blocks": "*url string, *block_no bigint, selector string, identity string, block_text string",
    "location_blank_profile": (
        "*pc_type string, *column_name string, null_cells bigint, blank_cells bigint, filled_cells bigint"
    ),
    "location_key_set": "*pc6 string, location_rows bigint",
    "lookup_one_per_postcode": (
        "*pc6 string, line_id bigint, name string, street string, town string, phone string, hits bigint, "
        "versions bigint"
    ),
    "lookup_worklist": "*postcode string, cause string, member_url string, location_rows bigint, first_row_id bigint",
    "member_details": "*url string, name string, street string, postcode string, town string, phone string",
    "member_lookup_export": (
        "*row_id bigint, postcode string, status string, name string, street string, town string, phone string"
    ),
    "name_match": "*pc6 string, *typed_name string, dir_name string, similarity double, accepted boolean",
    "nearest_listed_postcode": "*pc6 string, nearest_pc6 string, distance int, dir_name string",
    "page_elements": "*url string, *position bigint, tag string, glued_text string, spaced_text string",
    "page_links": "*url string, *position bigint, target string, host string, path string, slug string, label string",
    "page_province_mentions": "*url string, *province string, found_in string",
    "page_text": "*url string, spaced_text string, collapsed_text string, pieces bigint",
    "paged_listing_walk": "*place_url string, *company_url string, page_no int, page_url string",
    "place_hit_counts": (
        "*place_url string, links bigint, fetched bigint, with_postcode bigint, in_dataset bigint, "
        "first_links array<string>"
    ),
    "place_links": "*root_url string, *place_position bigint, place_url string, heading string, province string",
    "postcode_classify": (
        "*row_id bigint, pc_clean string, pc_norm string, pc_search string, pc_type string, pc6 string"
    ),
    "postcode_repair": "*row_id bigint, proposed_pc6 string, votes bigint, candidates bigint",
    "postcode_town_consensus": "*pc6 string, town string, votes bigint, towns bigint, share double",
    "province_load_rollup": (
        "*level string, *file_name string, *load_month string, loads bigint, weight_kg bigint, postcodes bigint"
    ),
    "recrawl_changes": (
        "*fetch_id bigint, *field string, url string, fetched_at timestamp, previous_fetch_id bigint, "
        "old_value string, new_value string"
    ),
    "run_province_sets": "*run_id bigint, *label string, known boolean",
    "search_outcomes": "*search_text string, search_id bigint, outcome string, member_url string",
    "source_agreement": (
        "*pc6 string, known_to string, dir_name string, lookup_name string, name_agrees boolean, "
        "street_agrees boolean, town_agrees boolean"
    ),
    "stream_company_records": (
        "*url string, fetch_id bigint, name string, street string, postcode string, town string, contact string, "
        "in_dataset boolean"
    ),
    "stream_enrich_locations": (
        "*row_id bigint, pc6 string, name string, street string, town string, phone string, kvk_nummer string, "
        "name_source string"
    ),
    "stream_fetch_health": (
        "*hour_start timestamp, fetches bigint, good bigint, gone bigint, throttled bigint, failed bigint"
    ),
    "stream_lookup_state": "*pc6 string, line_id bigint, status string, name string, attempts bigint, errors bigint",
    "stream_new_postcodes": "*pc6 string, row_id bigint",
    "stream_search_member_join": (
        "*search_id bigint, *fetch_id bigint, search_text string, name string, postcode string, agrees boolean"
    ),
    "top_postcodes_per_province": (
        "*file_name string, *position int, pc6 string, name string, loads bigint, weight_kg bigint"
    ),
    "unmatched_postcodes": (
        "*pc6 string, location_rows bigint, unnamed_rows bigint, last_loaded_at timestamp, lookups bigint"
    ),
    "overlooked_members": (
        "*search_text string, *result_no int, member_url string, name string, street string, town string, phone string"
    ),
    "repeated_loads": (
        "*row_id bigint, first_row_id bigint, copies bigint, pc6 string, loaded_at timestamp, weight_kg bigint"
    ),
    "rescued_from_cards": (
        "*company_url string, *place_url string, reason string, name string, postcode string, in_dataset boolean"
    ),
}


def assert_schema_and_unique_key(query_name, result_df, rows):
    """Assert that the query result has the expected schema and no duplicate keys."""
    expected_fields = [
        field.split() for field in RESULT_SCHEMAS[query_name].split(", ")
    ]
    assert result_df.dtypes == [
        (column.lstrip("*"), dtype) for column, dtype in expected_fields
    ]
    key_indices = [
        index
        for index, (column, _) in enumerate(expected_fields)
        if column.startswith("*")
    ]
    assert not key_indices or len(
        {tuple(row[index] for index in key_indices) for row in rows}
    ) == len(rows)
