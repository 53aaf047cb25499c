"""Per-node features for the content extraction model: markup, descendant text and position in the page."""

import re
from collections import Counter
from collections.abc import Sequence

import numpy as np

from placefill.llm.page_tree import PageTree
from placefill.llm.tree_model import Forest

_TAG_GROUPS = {
    "text": [""],
    "paragraph": "p pre blockquote".split(),
    "heading": "h1 h2 h3 h4 h5 h6".split(),
    "list": "ul ol dl table tbody thead tr".split(),
    "item": "li dt dd td th".split(),
    "figure": "figure figcaption caption".split(),
    "article": "article main".split(),
    "clutter": "nav header footer aside form dialog menu address fieldset".split(),
}
_TAG_TO_GROUP = {
    tag: index for index, tags in enumerate(_TAG_GROUPS.values()) for tag in tags
}

# Keywords that indicate boilerplate when they appear in a short text.
_BOILERPLATE_CUES = re.compile(
    r"""©|\b(?:copyright|all\ rights|cookies?|privacy|comments?|repl(?:y|ies)|responses|says:|wrote:|advertisement
    |sponsored|subscribe|newsletter|related|share|posted|sign\ (?:up|in)|log\ ?in|read\ more|popular)(?!\w)""",
    re.X | re.I,
)
_SHORT_CHARS = 200
_SITE_NAME_CHARS = 20
_MENU_SHARE = 0.6
_MIN_CANDIDATE_SCORE = 0.4
_HEADING_RANKS = {"h1": 1.0, "h2": 0.3}


class PageBatch:
    """A batch of pages stored as one ``forest`` of ``nodes``. All other attributes hold one value per node.

    Heuristics detect a few landmarks, such as the headline. These only serve as features: the model learns how
    much weight to give each one.
    """

    def __init__(self, trees: Sequence[PageTree]):
        self.nodes = [node for tree in trees for node in tree.nodes]
        self.texts = [node.text for node in self.nodes]
        self.forest = Forest.of(
            [[node.parent for node in tree.nodes] for tree in trees]
        )
        self._position = np.arange(len(self.nodes))
        self._in_title = np.array(
            [
                _title_coverage(node.text, tree.title)
                for tree in trees
                for node in tree.nodes
            ]
        )
        self._read_markup()
        self._find_headline()
        self._find_prose()
        self._find_story()

    def has_prose(self) -> np.ndarray:
        """Return whether each node's page has any text outside headings, links and boilerplate markup."""
        return self._on_page(self._prose > 0)

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row per node.

        Inside boilerplate sections only markup features are kept; otherwise a long list of comments could
        outweigh its section's markup.
        """
        masked_features = [
            feature * ~self._in_cordon
            for feature in (*self._of_text(), *self._of_siblings(), *self._of_place())
        ]
        return np.stack(
            [np.ones(len(self.nodes)), *self._of_markup(), *masked_features],
            axis=1,
            dtype=np.float32,
        )

    def _read_markup(self) -> None:
        tag_group = np.array([_TAG_TO_GROUP.get(node.tag, -1) for node in self.nodes])
        self._is = {name: tag_group == index for index, name in enumerate(_TAG_GROUPS)}
        self._is_box = (tag_group < 0) | self._is["article"] | self._is["clutter"]
        self._marked = self._is.pop("clutter") | self._each("named_clutter")
        self._in_article = self._within(
            (self._each("named_content") | self._is["article"]) & ~self._marked
        )

        own_chars = np.array([len(node.text) for node in self.nodes])
        non_link_chars = np.rint(own_chars * (1 - self._each("link_share")))
        self._plain, self._runs = self.forest.below(non_link_chars), self.forest.below(
            self._is["text"]
        )
        self._link_share = 1 - (self._plain + 1e-6) / (
            self.forest.below(own_chars) + 1e-6
        )
        self._body_text = non_link_chars * ~self._is["heading"][self.forest.parent]

    def _find_headline(self) -> None:
        """Find the heading that matches the page title, falling back to an h1. Ignore site names in the masthead."""
        forest = self.forest
        heading_weight = np.array(
            [_HEADING_RANKS.get(node.tag, 0) for node in self.nodes]
        )[forest.parent]
        is_short = forest.below(self._body_text) < _SHORT_CHARS
        self._in_masthead = self._within(self._marked & is_short) & ~self._in_article
        score = (
            self._in_title * (1 + 2 * self._is["heading"][forest.parent])
            + heading_weight
        ) / (1 + 2 * self._link_share)
        score *= self._is["text"] & ~self._in_masthead & (score >= _MIN_CANDIDATE_SCORE)
        non_candidate_chars = forest.below(
            self._body_text * ~self._in_masthead * (score == 0)
        )
        section_chars = np.minimum(
            non_candidate_chars[forest.nearest_above(non_candidate_chars > 0)],
            _SHORT_CHARS,
        )
        self._headline = forest.best(score * (1 + 2 * section_chars / _SHORT_CHARS))
        self._has_headline = self._holding(self._headline)
        self._after_headline = ~self._before_last(self._headline)

    def _find_prose(self) -> None:
        """Find the body text outside boilerplate sections.

        An element marked as boilerplate is exempt if it contains the headline or nearly all the text, since it is
        then a wrapper or an unclosed tag.
        """
        run_counts = self._runs
        has_low_link_density = self._link_share < 0.5
        wraps_page = (
            (run_counts > 0.9 * self._on_page(run_counts))
            & has_low_link_density
            & (run_counts > 3)
        )
        self._cordoned = (
            self._marked
            & ~self._has_headline
            & ~wraps_page
            & ~self._holding(self._each("tag") == "main")
        )
        self._in_cordon = self._within(self._cordoned)
        self._prose = self._body_text * (
            ~self._in_cordon & ~self._headline & has_low_link_density
        )

    def _find_story(self) -> None:
        """Locate the article, assuming it starts with prose near the headline.

        A text run's container is its nearest ancestor with more than one run.
        """
        forest = self.forest
        page_has_headline = self._on_page(self._headline)
        container = forest.nearest_above(self._runs > 1)
        container_chars = np.bincount(container, self._prose, len(self.nodes))
        self._prose_runs = np.bincount(container, self._prose > 0, len(self.nodes))
        headline_proximity = forest.above(self._has_headline) * self._after_headline
        is_opening = forest.best(
            (self._prose > 0)
            * np.where(
                page_has_headline, headline_proximity, container_chars[container]
            )
        )
        self._richest, self._lead = (
            forest.best(container_chars),
            np.bincount(container, is_opening, len(self.nodes)) > 0,
        )
        self._has_richest, self._has_opening = self._holding(
            self._richest
        ), self._holding(is_opening)
        is_candidate = self._has_opening & np.where(
            page_has_headline, self._has_headline, self._runs > 1
        )
        self._story = forest.best(is_candidate * self._position)
        self._in_story, self._in_lead = self._within(self._story), self._within(
            self._lead
        )
        self._aside = ~self._has_opening & ~self._has_headline

    def _of_markup(self) -> list[np.ndarray]:
        return [
            *self._is.values(),
            self._is_box & self._aside,
            self._each("named_content") & ~self._cordoned,
            self._in_article & ~self._in_cordon,
            self.forest.below(self._is["article"] & ~self._in_cordon)
            > self._is["article"],
            self._cordoned,
            self._in_cordon,
            self._in_masthead,
            (self._each("controls") > 0) & ~self._has_opening,
        ]

    def _of_text(self) -> list[np.ndarray]:
        has_cue = np.array(
            [
                len(text) <= _SHORT_CHARS and bool(_BOILERPLATE_CUES.search(text))
                for text in self.texts
            ]
        )
        run_counts = np.maximum(self._runs, 1)
        return [
            self._holding(has_cue) & self._is_box & self._aside,
            np.log1p(np.minimum(self._plain / run_counts, 1000)) / 5,
            self._link_share * ~self._has_opening,
            self.forest.below(self._is["text"] & (self._link_share > 0.5))
            / run_counts
            * ~self._has_opening,
            self._is_box & (self._link_share > _MENU_SHARE),
            self.forest.below(self._prose)
            / (self.forest.per_tree(np.add, self._prose) + 1),
        ]

    def _of_siblings(self) -> list[np.ndarray]:
        """Compute sibling similarity features.

        Comments and teasers resemble each other, while later sections of the article resemble its opening.
        """
        selectors = (node.style or node.outer_tag or node.tag for node in self.nodes)
        sibling_keys = list(zip(self.forest.parent.tolist(), selectors))
        key_counts = Counter(sibling_keys)
        opening_keys = {
            sibling_keys[index] for index in np.flatnonzero(self._has_opening)
        }
        matches_opening = np.array([key in opening_keys for key in sibling_keys])
        has_class = np.array([bool(node.style) for node in self.nodes])
        is_repeated = (
            np.array([key_counts[key] > 1 for key in sibling_keys])
            & (self._is_box | self._is["item"])
            & ~matches_opening
        )
        is_list_entry = (
            is_repeated & (self._runs > 1) & ~self._holding(self._is["heading"])
        )
        is_continuation = (
            matches_opening
            & self._in_story
            & self._aside
            & (self._prose_runs >= np.maximum(2, self._runs - 1))
        )
        is_dissimilar = self._is_box & ~matches_opening & ~self._has_headline
        return [
            is_list_entry,
            self._within(is_list_entry),
            self._holding(is_list_entry) & ~self._has_opening,
            matches_opening & self._in_story,
            matches_opening & self._in_story & has_class,
            matches_opening & ~self._in_story & self._aside & has_class,
            is_continuation,
            self._within(is_continuation),
            is_dissimilar & ~self._has_richest & has_class,
            is_dissimilar & self._in_lead & (self._runs == 1),
        ]

    def _of_place(self) -> list[np.ndarray]:
        """Compute positional features.

        The page header (masthead and notices) ends at the last menu before the container with the most prose.
        A headline in that region counts as part of the header unless it matches the page title.
        """
        prose_after_headline = self._prose * self._after_headline
        preceding_prose = np.cumsum(prose_after_headline) - prose_after_headline
        preceding_prose -= preceding_prose[self.forest.roots][self.forest.tree]
        is_menu = (
            self._is["text"]
            & (self._link_share > _MENU_SHARE)
            & self._before_last(self._richest)
        )
        in_page_header = (
            self._before_last(is_menu) & ~self._has_richest & ~self._in_article
        )
        is_long = np.array([len(text) > _SITE_NAME_CHARS for text in self.texts])
        headline_matches_title = self._on_page(
            self._headline & (self._in_title > 0) & is_long
        )
        outside_story = self._aside & ~self._in_story
        return [
            self._has_headline,
            self._has_headline & headline_matches_title,
            self._has_headline & ~headline_matches_title & in_page_header,
            self._has_headline & ~self._has_opening,
            ~self._has_headline & ~self._after_headline,
            in_page_header,
            self._has_opening,
            self._has_opening & ~self._in_story,
            self._has_richest,
            self._story,
            self._lead,
            self._in_story,
            self._in_lead,
            self._within(self._richest),
            outside_story & headline_matches_title,
            outside_story & self._on_page(self._headline & ~in_page_header),
            outside_story
            & ~self._in_article
            & self._on_page(self._has_opening & self._in_article),
            np.log1p(preceding_prose) / 5 * ~self._in_story,
        ]

    def _each(self, attribute: str) -> np.ndarray:
        return np.array([getattr(node, attribute) for node in self.nodes])

    def _holding(self, mask: np.ndarray) -> np.ndarray:
        return self.forest.below(mask) > 0

    def _within(self, mask: np.ndarray) -> np.ndarray:
        return self.forest.above(mask) > 0

    def _on_page(self, values: np.ndarray) -> np.ndarray:
        return self.forest.per_tree(np.maximum, values)

    def _before_last(self, mask: np.ndarray) -> np.ndarray:
        return self._position < self._on_page(mask * self._position)


def _title_coverage(text: str, title: str) -> float:
    return (
        len(text) / len(title) if 8 * len(text) > len(title) and text in title else 0.0
    )
