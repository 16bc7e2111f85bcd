"""Test wrapper inference and main-text extraction. All sites defined here are synthetic."""

from __future__ import annotations

import random
import re
from functools import reduce
from html import unescape

from tabtrail.llm import wrappers
from tabtrail.llm.extraction import TermRole, extract_main_text, infer_wrappers
from tabtrail.llm.markup import TEXT, parse
from tabtrail.llm.queries import main_texts
from tests.comparison import assert_rows
from tests.llm.corpora import prose, read_rows, table

PAGES_SCHEMA = "page_id long, url string, html string"
MENU_TEMPLATE = '<a href="/">Home</a> <a href="/{n}">Section {n}</a>'
LAYOUTS = {
    "semantic": (
        "<header><h1>The Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1></header>{body}"
        '<div class="share-box">Share {aside}</div></article><section id="comments"><article><p>{comment}</p></article>'
        "</section></main><aside>{aside}</aside><form><label>Mail</label><input></form><footer>{n}</footer>"
    ),
    "named": (
        '<form><div class="top">{menu}</div><div class="col post-{n}"><h1>{title}</h1><div class="txt">{body}'
        '<div class="x">Subscribe today for more.</div></div></div><div class="side">{aside}</div></form>'
    ),
    "bare": (
        "<div>{menu}</div><div>We use cookies.</div><div><h1>{title}</h1>{body}</div><div><h3>More</h3>{aside}</div>"
        "<div><div><h4>Reader {n}</h4><p>{comment}</p></div><div><h4>Guest</h4><p>{aside}</p></div></div><div>(c)</div>"
    ),
    "table": (
        "<table><tr><td>The Site<tr><td>{menu}<td><h2>{title}</h2>{body}<td><h4>Weather</h4>{aside}"
        "<tr><td><address>Contact us</address></table>"
    ),
}


def make_page(layout, page_id):
    title = prose(page_id, 4)
    paragraphs = prose(1000 + page_id, 40 + 24 * page_id, per_line=20).split("\n")
    fields = {
        "aside": prose(2000 + page_id, 6),
        "comment": prose(3000 + page_id, 12),
        "menu": MENU_TEMPLATE.format(n=page_id),
    }
    html = LAYOUTS[layout].format(
        n=page_id,
        title=title,
        body="".join(f"<p>{text}</p>" for text in paragraphs),
        **fields,
    )
    return f"https://{layout}.test/{page_id}", html, "\n".join([title, *paragraphs])


def induce_wrapper(*pages):
    return reduce(
        wrappers.unify, (wrappers.infer_page_wrapper(parse(html)) for html in pages)
    )


def test_extracts_article_text_from_corpus_pages(spark, data_dir):
    expected = []
    for page_id, url, html in read_rows(data_dir, "pages", "page_id", "url", "html"):
        blocks = re.split(
            r"<[^>]*>", re.search(r"<article>(.*)</article>", html, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows(main_texts(spark, data_dir), expected)


def test_extracts_main_text_with_and_without_semantic_markup(spark):
    pages = [make_page(layout, page_id) for layout in LAYOUTS for page_id in range(6)]
    extracted_df = extract_main_text(
        table(
            spark,
            [(i, url, html) for i, (url, html, _) in enumerate(pages)],
            PAGES_SCHEMA,
        )
    )
    assert dict(extracted_df.select("url", "text").collect()) == {
        url: text for url, _, text in pages
    }


def test_inferred_wrappers_apply_to_new_pages_regardless_of_partitioning(spark):
    training_df = table(
        spark,
        [(page_id, *make_page("bare", page_id)[:2]) for page_id in range(12)],
        PAGES_SCHEMA,
    )
    url, html, text = make_page("bare", 20)
    new_df = table(
        spark,
        [(20, url, html.replace("</h1>", "</h1><blockquote>First quote</blockquote>"))],
        PAGES_SCHEMA,
    )
    for n_partitions in (1, 5):
        wrappers_df = infer_wrappers(training_df.repartition(n_partitions))
        assert_rows(wrappers_df.select("host", "n_pages"), [("bare.test", 12)])
        assert extract_main_text(new_df, wrappers_df).first().text == text.replace(
            "\n", "\nFirst quote\n", 1
        )


def test_wrapper_size_is_bounded_with_page_specific_element_ids(spark):
    rows, expected = [], []
    for page_id in range(600):
        title = prose(page_id, 4)
        heading = prose(1000 + page_id, 2)
        body = prose(2000 + page_id, 40, per_line=40)
        slug = "".join(random.Random(page_id).choices("klmnop", k=12))
        fields = {
            "aside": prose(3000 + page_id, 6),
            "menu": MENU_TEMPLATE.format(n=page_id),
            "n": page_id,
            "title": title,
        }
        html = LAYOUTS["named"].format(
            body=f'<section id="{slug}"><h2>{heading}</h2><p>{body}</section>', **fields
        )
        rows.append(
            (
                page_id,
                "https://slugs.test/",
                html.replace('class="col', f'id="{slug}" class="col'),
            )
        )
        expected.append((page_id, "https://slugs.test/", f"{title}\n{heading}\n{body}"))
    for n_partitions in (1, 5):
        pages_df = table(spark, rows, PAGES_SCHEMA).repartition(n_partitions)
        wrappers_df = infer_wrappers(pages_df)
        assert wrappers_df.first().pattern.count("<h1>") <= wrappers.CROWDED_LABELS
        assert_rows(extract_main_text(pages_df, wrappers_df), expected)


def test_wrapper_matches_all_source_pages_after_pruning_rare_labels(monkeypatch):
    monkeypatch.setattr(wrappers, "CROWDED_LABELS", 4)
    rng = random.Random(1)

    def generate_html(depth):
        tags = rng.choices(
            ["div", "ul", "nav", "x-a", "x-b"], k=rng.randrange(7) if depth else 0
        )
        return "t" + "".join(
            f"<{tag} id={rng.choice('abc')}>{generate_html(depth - 1)}</{tag}>"
            for tag in tags
        )

    for _ in range(100):
        pages = [generate_html(3) for _ in range(4)]
        role = TermRole.of(induce_wrapper(*pages))
        assert all(role.matches(parse(html)) for html in pages)


def test_mismatches_generalize_to_text_slots_optionals_and_repeats():
    wrapper = induce_wrapper(
        "<h1>Books</h1><ul><li>One</ul><dl><dt>a<dd>b</dl>",
        "<h1>Books</h1><h2>Sale</h2><ul><li>Two<li>Three</ul><dl><dt>c<dd>d<dt>e<dd>f</dl>",
    )
    assert wrappers.pattern(wrapper) == (
        "<h1>#fixed</> (<h2>#fixed</>)? <ul>(<li>#text</>)+</> <dl>((<dt>#text</>)? (<dd>#text</>)?)+</>"
    )
    assert wrappers.loads(wrappers.dumps(wrapper)) == wrapper


def test_wrapper_is_union_free_regex_matching_all_source_pages():
    rng = random.Random(0)

    def generate_html(depth):
        tags = rng.choices(
            ["ul", "ol", "pre", "figure"], k=rng.randrange(4) if depth else 0
        )
        return rng.choice(["", "a", "b"]) + "".join(
            f"<{tag}>{generate_html(depth - 1)}</{tag}>" for tag in tags
        )

    def serialize(node):
        return "".join(
            TEXT if child.tag == TEXT else f"<{child.label}>{serialize(child)}</>"
            for child in node.children
        )

    for _ in range(200):
        pages = [generate_html(2) for _ in range(3)]
        regex = (
            wrappers.pattern(induce_wrapper(*pages))
            .replace("#fixed", TEXT)
            .replace(" ", "")
        )
        assert "|" not in regex
        assert all(re.fullmatch(regex, serialize(parse(html))) for html in pages)


def test_handles_edge_cases_and_empty_input(spark):
    long_text = prose(1, 60_000)
    cases = [
        (None, ""),
        ("", ""),
        ("<nav>only a menu</nav>", ""),
        ("no  markup &lt;at&gt;\n all, 1 < 2", "no markup <at> all, 1 < 2"),
        (
            "<P title='a>b'>in<B>line</B>&nbsp;&#233;&amp;lt;<br/>next<!-- <p>no --><script>'</p>'",
            "inline é&lt;\nnext",
        ),
        (
            "<p>shown<p hidden>not<p style='display: none'>not</div></p><p>cut <a href=",
            "shown\ncut",
        ),
        (
            "<h2 id='related-work'>Related work</h2><p title='a hidden gem'>shown",
            "Related work\nshown",
        ),
        ("<div>" * 5000 + "deep" + "</div>" * 5000, "deep"),
        ("<p>" + long_text.replace("\n", "<p>"), long_text),
    ]
    rows = [
        (page_id, f"http://site{page_id}.test/", html)
        for page_id, (html, _) in enumerate(cases)
    ]
    duplicate_rows = [
        (None, None, "<article><h1>Same</h1><p>in every copy</p></article>")
    ] * 3
    expected = [(*row[:2], text) for row, (_, text) in zip(rows, cases, strict=True)]
    expected += [(None, None, "Same\nin every copy")] * 3
    assert_rows(
        extract_main_text(table(spark, rows + duplicate_rows, PAGES_SCHEMA)), expected
    )
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).count() == 0
