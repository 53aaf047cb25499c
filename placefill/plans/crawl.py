"""Traverse the business directory's stored pages, from root pages through place pages to company pages."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    col,
    concat,
    exists,
    explode,
    flatten,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    posexplode,
    size,
    transform,
    when,
)

from placefill.functions import arrays, columns, markup, urls
from placefill.functions.provinces import Provinces
from placefill.operators.lookup import Lookup
from placefill.operators.sizing import spread
from placefill.plans import companies, pages
from placefill.settings import DIRECTORY_SITE, Site

# Tags that act as headings for groups of place links on a root page.
HEADING_TAGS = ("h2", "h3", "h4", "strong", "b")


@dataclass(frozen=True)
class Crawl:
    """A crawl from a set of root URLs. Pages that were never fetched are excluded.

    A page's type is not known in advance, so ``digest`` holds the root, place and company fields extracted
    from every current page. The HTML is read and parsed once, regardless of how many roots and runs reach
    a page, and each hop is a join between the compact digest rows.
    """

    root_urls: DataFrame
    digest: Lookup

    @classmethod
    def read(
        cls,
        fetches: DataFrame,
        runs: DataFrame,
        site: Site = DIRECTORY_SITE,
        known_postcodes: Lookup | None = None,
        **extra_cols: Column,
    ) -> "Crawl":
        """Parse the pages and build a crawl starting from every ``root_url`` in ``runs``.

        Business records are extracted only if ``known_postcodes`` is given. ``extra_cols`` adds columns derived
        from ``page``.
        """
        root_urls = _distinct_urls(runs, "root_url")
        parsed_df, page = pages.parsed(
            Lookup.build(root_urls, "url").flag(
                pages.get_current_pages(fetches), "is_root", skewed=False
            )
        )
        digest_df = parsed_df.select(
            "url",
            "fetch_id",
            "page",
            when(col("is_root"), _extract_links_with_headings(page, site)).alias(
                "place_links"
            ),
            company_urls(pages.extract_link_targets(page, site), col("url")).alias(
                "company_urls"
            ),
            *(column.alias(name) for name, column in extra_cols.items()),
        )
        if known_postcodes is not None:
            records_df = known_postcodes.read_once(
                companies.with_company_record(digest_df).drop("postcode_source")
            )
            digest_df = known_postcodes.renamed(pc6="postcode").flag(
                records_df, "in_dataset"
            )
        return cls(root_urls, Lookup.build(digest_df.drop("page"), "url"))

    @property
    def roots(self) -> DataFrame:
        """``root_url, root_found`` for each distinct root."""
        found_df = self._root_pages.select("url", lit(True).alias("root_found"))
        return (
            self.root_urls.join(found_df, "url", "left")
            .fillna(False)
            .withColumnRenamed("url", "root_url")
        )

    def place_links(self, provinces: Provinces = Provinces()) -> DataFrame:
        """Return the same rows as :func:`place_links`, using the digest instead of the fetch log."""
        return _place_link_rows(self._root_pages, provinces)

    @property
    def as_places(self) -> Lookup:
        """Lookup from each current page's ``place_url`` to its distinct ``company_urls`` in page order."""
        return self.digest.only("company_urls").renamed(url="place_url")

    @property
    def as_businesses(self) -> Lookup:
        """Lookup from each current page's ``company_url`` to its record; ``in_dataset`` flags known postcodes."""
        return self.digest.only(*companies.FIELDS, "in_dataset").renamed(
            url="company_url"
        )

    @property
    def places(self) -> DataFrame:
        """The rows of :attr:`as_places` that a root links to."""
        return self.as_places.rows.join(
            self.place_links().select("place_url").distinct(), "place_url", "left_semi"
        )

    @property
    def company_links(self) -> DataFrame:
        """``place_url, company_url, link_rank`` for each company link, whether or not its page was fetched."""
        return _rank_company_links(self.places)

    def visits(self, links_df: DataFrame, company_lookup: Lookup) -> DataFrame:
        """Join each place link to that place's companies, keeping only those in ``company_lookup``.

        A root's visit order is ``place_position``, then ``link_rank``. A place linked twice is visited twice.
        """
        # Repartition because a root's links are exploded from a single row and each one fans out again.
        with_companies_df = self.as_places.attach(
            spread(links_df, *links_df.columns), "inner"
        )
        return company_lookup.attach(_rank_company_links(with_companies_df), "inner")

    @property
    def _root_pages(self) -> DataFrame:
        return self.digest.rows.select("url", "place_links").dropna()


def place_links(
    fetches: DataFrame,
    runs: DataFrame,
    provinces: Provinces,
    site: Site = DIRECTORY_SITE,
) -> DataFrame:
    """Return each root page's internal links, with the province from the nearest preceding heading.

    A heading that names no province resets the current province. Menu links and duplicates are kept. Only the
    root pages are parsed.
    """
    parsed_df, page = pages.parsed(
        pages.get_current_pages(
            _filter_fetches_by_url(fetches, _distinct_urls(runs, "root_url"))
        )
    )
    return _place_link_rows(
        parsed_df.withColumn("place_links", _extract_links_with_headings(page, site)),
        provinces,
    )


def filter_within_two_hops(
    fetches: DataFrame, runs: DataFrame, site: Site = DIRECTORY_SITE
) -> DataFrame:
    """Keep the fetches within two hops of a root. This avoids most parsing for a few roots in a large log."""
    reachable_df = _distinct_urls(runs, "root_url")
    for _ in range(2):
        parsed_df, page = pages.parsed(
            pages.get_current_pages(_filter_fetches_by_url(fetches, reachable_df))
        )
        targets_df = parsed_df.select(
            explode(
                array_append(pages.extract_link_targets(page, site), col("url"))
            ).alias("target")
        )
        reachable_df = Lookup.build(_distinct_urls(targets_df, "target"), "url").rows
    return _filter_fetches_by_url(fetches, reachable_df)


def company_urls(targets: Column, place_url: Column) -> Column:
    """Return the distinct targets, in order, whose path has the place's slug as a directory, regardless of host."""
    return arrays.bind(
        concat(lit("/"), urls.slug(place_url), lit("/")),
        lambda segment: F.filter(
            array_distinct(targets),
            lambda target: lower(urls.path(target)).contains(segment),
        ),
    )


def _extract_links_with_headings(page: Column, site: Site) -> Column:
    """Return the links on the page at ``url`` as ``array<struct<place_url, heading, place_position>>``.

    An unclosed heading extends to the end of the page, so a heading is parsed only if a qualifying link follows it.
    """

    def is_place_link(target: Column) -> Column:
        return urls.host(target).contains(site.domain) & (target != col("url"))

    def extract_heading(sections: Column, index: Column) -> Column:
        section_match = markup.first(sections[index], *HEADING_TAGS)
        remainder_match = markup.first(
            array_join(F.slice(sections, index + 1, size(sections)), ""), *HEADING_TAGS
        )
        ends_in_section = length(section_match) < length(sections[index])
        return markup.glued_text(
            when(ends_in_section, section_match).when(index > 0, remainder_match)
        )

    def extract_section_links(sections: Column, index: Column) -> Column:
        def add_heading(targets: Column) -> Column:
            return arrays.bind(
                when(exists(targets, isnotnull), extract_heading(sections, index)),
                lambda heading: transform(
                    targets,
                    lambda target: columns.struct(place_url=target, heading=heading),
                ),
            )

        place_urls = transform(
            pages.extract_link_targets(sections[index], site),
            lambda link: when(is_place_link(link), link),
        )
        return arrays.bind(place_urls, add_heading)

    links = arrays.bind(
        markup.split_sections(page, *HEADING_TAGS),
        lambda sections: flatten(
            transform(sections, lambda _, index: extract_section_links(sections, index))
        ),
    )
    numbered_links = transform(
        links,
        lambda link, index: link.withField("place_position", index.cast("bigint") + 1),
    )
    return F.filter(numbered_links, lambda link: link["place_url"].isNotNull())


def _place_link_rows(root_pages_df: DataFrame, provinces: Provinces) -> DataFrame:
    links_df = root_pages_df.select(col("url").alias("root_url"), inline("place_links"))
    province = provinces.of_heading(col("heading"))
    return links_df.select(
        "root_url", "place_position", "place_url", "heading", province.alias("province")
    )


def _rank_company_links(places_df: DataFrame) -> DataFrame:
    exploded_df = places_df.select(
        "*", posexplode("company_urls").alias("index", "company_url")
    )
    return exploded_df.withColumn("link_rank", (col("index") + 1).cast("bigint")).drop(
        "company_urls", "index"
    )


def _distinct_urls(df: DataFrame, url_col: str) -> DataFrame:
    return df.select(col(url_col).alias("url")).distinct()


def _filter_fetches_by_url(fetches: DataFrame, urls_df: DataFrame) -> DataFrame:
    return Lookup.build(urls_df, "url").attach(fetches, "left_semi")
