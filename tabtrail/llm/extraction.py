"""Main-text extraction by wrapper induction: infer one wrapper per host, then use it to extract each article.

The wrapper separates the site template from the content. Constant text, link-heavy slots and elements whose
markup identifies them as boilerplate are dropped. The article is the innermost non-repeating element that
contains most of the remaining text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8, spark_partition_id

from tabtrail.llm import wrappers
from tabtrail.llm.batches import slice_batches, to_python_strings
from tabtrail.llm.columns import coalesce_text
from tabtrail.llm.markup import (
    WILDCARD_NAME,
    BOILERPLATE_MARKER,
    HEADINGS,
    TEXT,
    Node,
    parse,
    to_wildcard_label,
)
from tabtrail.llm.url_filter import url_host
from tabtrail.llm.wrappers import Term
from tabtrail.sources.scratch import materialize

MAX_LINK_SHARE = 0.5
DOMINANT_CHILD_SHARE = 2 / 3
TITLED_CHILD_SHARE = 1 / 4
MIN_ARTICLE_CHARS = 200

_SALT_BUCKETS = 256
_WRAPPERS_PER_BATCH = 256


@dataclass(frozen=True)
class TermRole:
    """The properties of a wrapper term that determine how it is treated during extraction."""

    prose: float
    """Average number of content characters per occurrence. Terms with none are skipped."""
    repeated: bool
    has_title: bool
    has_landmark: bool
    children: dict[str, TermRole]
    seen_once: bool = False

    @classmethod
    def of(
        cls,
        term: Term,
        label: str = "body",
        repeated: bool = False,
        ancestor_tags: frozenset[str] = frozenset(),
    ) -> TermRole:
        """Derive the role of a term nested in ``ancestor_tags``. An article title is content even if constant."""
        if label == TEXT:
            is_boilerplate = (
                term.is_template or term.link_chars > MAX_LINK_SHARE * term.chars
            )
            is_content = not is_boilerplate or ancestor_tags >= {"article", "h1"}
            return cls(
                is_content * term.chars / term.occurrences,
                repeated,
                is_content and "h1" in ancestor_tags,
                False,
                {},
            )
        tag = label.removesuffix(BOILERPLATE_MARKER).partition(".")[0]
        children = {}
        content_chars = 0.0
        for group in term.body:
            for child_label, child_term in group.terms.items():
                is_single_label = (
                    len(group.terms) == 1 and WILDCARD_NAME not in child_label
                )
                child_repeats = group.repeated and (
                    is_single_label or child_term.occurrences > term.occurrences
                )
                children[child_label] = cls.of(
                    child_term, child_label, child_repeats, ancestor_tags | {tag}
                )
                content_chars += (
                    children[child_label].prose
                    * child_term.occurrences
                    / term.occurrences
                )
        has_title = any(child.has_title for child in children.values())
        child_has_landmark = any(child.has_landmark for child in children.values())
        has_landmark = not repeated and (
            child_has_landmark or tag in ("article", "main")
        )
        # Some sites put a whole page inside a form, or in a layout that is named after its sidebar.
        contains_article = has_title and (
            has_landmark or content_chars >= MIN_ARTICLE_CHARS
        )
        if not content_chars or (
            label.endswith(BOILERPLATE_MARKER) and not contains_article
        ):
            return cls(0.0, repeated, False, False, children, term.occurrences == 1)
        return cls(
            content_chars,
            repeated,
            has_title,
            has_landmark,
            children,
            term.occurrences == 1,
        )

    def _roles_for(self, child: Node) -> list[TermRole]:
        """Return the roles for the child's exact and wildcard labels, in priority order.

        An exact match seen only once goes last, because one occurrence cannot reveal a template.
        """
        exact = self.children.get(child.label)
        wildcard = self.children.get(to_wildcard_label(child.label))
        if exact is None or wildcard is None or exact is wildcard:
            return [exact or wildcard] if exact or wildcard else []
        return [wildcard, exact] if exact.seen_once else [exact, wildcard]

    def _role_of(self, child: Node) -> TermRole:
        preferred, *fallbacks = self._roles_for(child)
        return fallbacks[0] if fallbacks and not preferred.matches(child) else preferred

    def matches(self, node: Node) -> bool:
        """Return whether every descendant element and text block of the node has a matching term."""
        return all(
            any(role.matches(child) for role in self._roles_for(child))
            for child in node.children
        )

    def content(self, node: Node) -> list[tuple[Node, TermRole]]:
        """Return the children of a matching node that contain content, paired with their roles."""
        return [
            (child, role)
            for child in node.children
            if (role := self._role_of(child)).prose
        ]


def _find_article_node(node: Node, role: TermRole) -> tuple[Node, TermRole]:
    """Descend the tree while a single child clearly contains the entire article."""
    while node.tag != "article" and (children := role.content(node)):
        total_chars = sum(child_role.prose for _, child_role in children)
        has_text_blocks = any(
            child.tag in HEADINGS or child.tag == "p" for child, _ in children
        )
        n_titles = sum(child_role.has_title for _, child_role in children)
        candidates = [
            (child, child_role)
            for child, child_role in children
            if child_role.has_landmark
            or not (has_text_blocks or child_role.repeated)
            and child_role.prose
            >= total_chars
            * (
                TITLED_CHILD_SHARE
                if child_role.has_title
                else 1 if n_titles else DOMINANT_CHILD_SHARE
            )
        ]
        if not candidates:
            break
        best_child, best_role = max(
            candidates, key=lambda pair: (pair[1].has_landmark, pair[1].prose)
        )
        if not best_role.has_title and any(child.tag == "h1" for child, _ in children):
            break
        node, role = best_child, best_role
    return node, role


def _iter_text_blocks(node: Node, role: TermRole) -> Iterator[str]:
    if node.tag == TEXT:
        yield node.text
    for child_and_role in role.content(node):
        yield from _iter_text_blocks(*child_and_role)


def _merge_wrappers_by_host(
    df: DataFrame, col_name: str, to_wrapper: Callable[[str], Term]
) -> DataFrame:
    """Merge consecutive rows with the same host into one wrapper.

    Each batch is sorted by host first, so only one wrapper is accumulated at a time.
    """

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_batches = slice_batches(
            (batch.sort_by("host") for batch in batches), col_name
        )
        pairs = (
            pair
            for batch in sorted_batches
            for pair in zip(
                to_python_strings(batch["host"]),
                to_python_strings(batch[col_name]),
                strict=True,
            )
        )
        host_groups = groupby(pairs, itemgetter(0))
        merged = (
            (host, reduce(wrappers.unify, (to_wrapper(value) for _, value in group)))
            for host, group in host_groups
        )
        for chunk in batched(merged, _WRAPPERS_PER_BATCH):
            records = [
                (
                    host,
                    wrapper.occurrences,
                    wrappers.pattern(wrapper),
                    wrappers.dumps(wrapper),
                )
                for host, wrapper in chunk
            ]
            yield pa.record_batch(
                list(zip(*records, strict=True)),
                ["host", "n_pages", "pattern", "wrapper"],
            )

    return df.select("host", col_name).mapInArrow(
        merge_partition, "host string, n_pages long, pattern string, wrapper string"
    )


def _with_host(pages: DataFrame) -> DataFrame:
    host = make_valid_utf8(url_host(coalesce_text("url")))
    return pages.select(
        col("page_id").cast("long"),
        "url",
        host.alias("host"),
        coalesce_text("html").alias("html"),
    )


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one wrapper per host from ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``host``, ``n_pages``, ``pattern`` and ``wrapper``. Pages are aligned map-side, so only wrappers are
    shuffled. Each host's wrappers are merged within salt buckets first, then across buckets. Pages without a host
    share one wrapper.
    """
    partial = _merge_wrappers_by_host(
        _with_host(pages), "html", lambda html: wrappers.infer_page_wrapper(parse(html))
    )
    salted = partial.withColumn(
        "salt", spark_partition_id() % _SALT_BUCKETS
    ).repartition("host", "salt")
    merged = _merge_wrappers_by_host(
        salted.sortWithinPartitions("host", "wrapper"), "wrapper", wrappers.loads
    )
    return _merge_wrappers_by_host(
        merged.repartition("host").sortWithinPartitions("host", "wrapper"),
        "wrapper",
        wrappers.loads,
    )


def extract_main_text(
    pages: DataFrame, known_wrappers: DataFrame | None = None
) -> DataFrame:
    """Return one row per input row: ``page_id``, ``url`` and the article as ``text``, with one block per line.

    ``known_wrappers`` is the materialized output of ``infer_wrappers``; by default, wrappers are inferred from
    ``pages``. A page that does not match its host's wrapper is aligned with it first, starting from an empty
    wrapper if the host has none. No template can be inferred for a host with a single article, so its boilerplate
    is detected from markup and link density alone.

    Null or empty HTML, or a page without content, yields empty text. Duplicate rows and null ids or URLs pass
    through; other columns are ignored.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(
            (batch.sort_by("host") for batch in batches), "html"
        ):
            texts = []
            rows = zip(
                batch["wrapper"].to_pylist(),
                to_python_strings(batch["html"]),
                strict=True,
            )
            for serialized, group in groupby(rows, itemgetter(0)):
                wrapper = wrappers.loads(serialized) if serialized else Term()
                host_role = TermRole.of(wrapper)
                for page in (parse(html) for _, html in group):
                    role = (
                        host_role
                        if host_role.matches(page)
                        else TermRole.of(
                            wrappers.unify(wrapper, wrappers.infer_page_wrapper(page))
                        )
                    )
                    texts.append(
                        "\n".join(_iter_text_blocks(*_find_article_node(page, role)))
                    )
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    host_wrappers = (
        materialize(infer_wrappers(pages)) if known_wrappers is None else known_wrappers
    ).select("host", "wrapper")
    return (
        _with_host(pages)
        .join(host_wrappers, "host", "left")
        .mapInArrow(extract_partition, "page_id long, url string, text string")
    )
