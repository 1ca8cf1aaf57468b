"""Extract the main text of pages by inferring each host's template (Arasu and Garcia-Molina, 2003).

Tokens are tags and text runs, identified by their DOM path. Tokens with equal occurrence counts on every page of a
host come from the same part of its template and form an equivalence class. A class is valid if its tokens are
consistently ordered and it nests within the other classes. The gaps between valid tokens are the slots for page data.

Slots are classified by their content across a host's pages: the element that holds the prose on the most pages is
the main element, and a class that repeats after the article, once per record, is a comment thread.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from foldwise.llm.joins import lookup_join
from foldwise.llm.markup import HEADING_TAGS, TEXT_NODE_TAG, Node, hash_role, parse_html
from foldwise.llm.outline import PageOutline
from foldwise.llm.texts import flat_map_rows
from foldwise.runtime import materialize

# Minimum fraction of a class's pages on which it must be correctly ordered and nested.
MIN_AGREEMENT = 0.9
# Pages that differ only in numbers, or in text runs shorter than this (e.g. counters, dates), are near-duplicates.
MIN_DISTINCTIVE_RUN_LENGTH = 32
_DIGITS = b"0123456789"
_HOST_SQL = "nullif(lower(regexp_extract(url, '^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)')), '')"
_SHAPE_FIELDS = {
    "role": "long",
    "parent": "int",
    "tag": "string",
    "mark": "tinyint",
    "is_named": "boolean",
    "n_chars": "int",
    "n_link_chars": "int",
}


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return each row's ``page_id``, ``url``, main ``text`` and a ``from_template`` flag.

    The text is the content of the slots inside the template's main element, one line per block. It includes the
    template's headings above those slots but excludes comment threads, boilerplate and link lists. Extraction falls
    back to the page's own outline if the page lacks that element, has no host, or is one of many captures of a single
    article. A null page yields empty text, and duplicate rows are preserved. ``templates`` is the output of
    ``infer_templates`` and is inferred from ``pages`` by default.
    """
    templates = infer_templates(pages) if templates is None else templates
    threads_sql = "transform(filter(classes, own -> own.thread_in IS NOT NULL), own -> array(own.tokens[0], own.thread_in))"
    lookup = templates.selectExpr(
        "host", "main", "flatten(classes.tokens) AS tokens", f"{threads_sql} AS threads"
    )
    rows = pages.selectExpr(
        "bigint(page_id)", "string(url)", "string(html)", f"{_HOST_SQL} AS host"
    )
    joined = lookup_join(
        rows,
        lookup,
        ["host"],
        "left",
        salt="page_id, url",
        weight="size(tokens) DIV 8 + 1",
    )
    schema = "page_id long, url string, text string, from_template boolean"
    return flat_map_rows(joined.drop("host"), _extract_page_text, schema)


def infer_templates(
    pages: DataFrame, min_share: float = 0.1, min_pages: int = 4
) -> DataFrame:
    """Return each ``host`` with its ``n_pages`` (near-duplicates count once), valid ``classes`` and ``main`` element.

    Each class has its ordered ``tokens`` and its enclosing ``slot``, identified by the token preceding that slot. If
    the class is a comment thread on most of its pages, ``thread_in`` is the enclosing element.

    A token must occur on at least ``min_share`` of the host's pages. A text run must also occur on at least
    ``min_pages`` pages, so that a sentence shared by two articles is not mistaken for template text. The main element
    is the one that holds the prose on the most pages.
    """
    fields = ", ".join(
        f"{name} array<{data_type}>" for name, data_type in _SHAPE_FIELDS.items()
    )
    rows = pages.selectExpr(f"{_HOST_SQL} AS host", "string(html)").filter(
        "host IS NOT NULL AND html IS NOT NULL"
    )
    schema = f"host string, page long, counts array<struct<role: long, is_text: boolean, count: int>>, {fields}"
    by_page = flat_map_rows(rows, _build_skeleton, schema).groupBy("host", "page")
    skeletons = materialize(
        by_page.agg(F.min(struct(*_SHAPE_FIELDS, "counts")).alias("one")).select(
            "host", "page", "one.*"
        )
    )
    candidates = _find_candidate_classes(skeletons, min_share, min_pages)
    weight = "size(flatten(classes.roles)) DIV 8 + 1"
    joined = lookup_join(
        skeletons, candidates, ["host"], salt="page", uses="n_pages", weight=weight
    )
    schema = "host string, n_pages long, support long, tokens array<long>, slot long, main long, thread_in long"
    valid_classes = (
        flat_map_rows(joined.drop("page", "counts"), _emit_class_votes, schema)
        .groupBy("host", "n_pages", "support", "tokens")
        .agg(
            expr("count(*) AS n_valid"),
            expr("count(main) AS n_main"),
            expr(
                "if(2 * count(thread_in) > count(*), mode(thread_in, true), null) AS thread_in"
            ),
            expr("mode(slot, true) AS slot"),
            expr("mode(main, true) AS main"),
        )
        .filter(f"n_valid >= {MIN_AGREEMENT} * support")
    )
    nested_classes_sql = "filter(classes, class -> class.slot IS NULL OR array_contains(tokens, class.slot)) AS classes"
    return (
        valid_classes.groupBy("host", "n_pages")
        .agg(
            expr(
                "sort_array(collect_list(struct(support, tokens, slot, thread_in)), false) AS classes"
            ),
            expr("flatten(collect_list(tokens)) AS tokens"),
            expr("max(struct(n_main, main)).main AS main"),
        )
        .selectExpr("host", "n_pages", nested_classes_sql, "main")
    )


def _find_candidate_classes(
    skeletons: DataFrame, min_share: float, min_pages: int
) -> DataFrame:
    """Find each host's frequent equivalence classes that contain markup.

    Their total token count is at most the mean token count per page divided by ``min_share``. Occurrence vectors are
    aggregated into hashes, so no task needs all pages of a host.
    """
    page_counts = skeletons.groupBy("host").agg(expr("count(*) AS n_pages"))
    vectors = (
        skeletons.selectExpr("host", "page", "inline(counts)")
        .groupBy("host", "role", "is_text")
        .agg(
            expr("bit_xor(xxhash64(page, count)) AS vector"),
            expr("count(*) AS support"),
            expr("max(count) > 1 AS repeats"),
        )
        .filter(f"support >= {min_pages} OR NOT is_text")
    )
    return (
        lookup_join(materialize(vectors), page_counts, ["host"], salt="role")
        .filter(f"support >= {min_share} * n_pages")
        .groupBy("host", "n_pages", "vector", "support", "repeats")
        .agg(
            expr("sort_array(collect_list(role)) AS roles"),
            expr("bool_and(is_text) AS is_text"),
        )
        .filter("NOT is_text")
        .groupBy("host", "n_pages")
        .agg(
            expr(
                "sort_array(collect_list(struct(support, size(roles) AS size, roles, repeats)), false) AS classes"
            )
        )
    )


def _build_skeleton(host: str, html: str) -> Iterator[dict]:
    """Yield a page's structure without its text. Near-duplicates get the same ``page`` hash, so they count once."""
    nodes = parse_html(html)
    counts = Counter((node.role, node.tag == TEXT_NODE_TAG) for node in nodes)
    distinctive_runs = [
        run.text.encode().translate(
            None, b"" if nodes[run.parent].tag in HEADING_TAGS else _DIGITS
        )
        for run in map(nodes.__getitem__, PageOutline(nodes).runs(0))
        if run.n_chars >= MIN_DISTINCTIVE_RUN_LENGTH
        or nodes[run.parent].tag in HEADING_TAGS
    ]
    yield {
        "host": host,
        "page": hash_role(0, b"\n".join(distinctive_runs).decode()),
        "counts": [
            {"role": role, "is_text": is_text, "count": count}
            for (role, is_text), count in counts.items()
        ],
        **{name: [getattr(node, name) for node in nodes] for name in _SHAPE_FIELDS},
    }


def _emit_class_votes(
    host: str, n_pages: int, classes: list[dict], **shape: list
) -> Iterator[dict]:
    """Yield one vote per class that is valid on a page: its token order, its slot, its enclosing element if it is a
    comment thread, and the page's main element if the class contains it."""
    nodes = [Node(*fields) for fields in zip(*(shape[name] for name in _SHAPE_FIELDS))]
    class_by_token = {
        token: i
        for i, candidate in enumerate(classes)
        for role in candidate["roles"]
        for token in (role, ~role)
    }
    valid_classes = _resolve_class_nesting(
        [token for token in _tokenize_nodes(nodes) if token in class_by_token],
        class_by_token,
    )
    outline = PageOutline(
        nodes,
        template_tokens := {
            token for tokens, _ in valid_classes.values() for token in tokens
        },
    )
    threads = outline.threads(
        {tokens[0] for i, (tokens, _) in valid_classes.items() if classes[i]["repeats"]}
    )
    main = nodes[
        (
            PageOutline(nodes, template_tokens, threads) if threads else outline
        ).main_element()
    ].role
    for i, (tokens, slot) in valid_classes.items():
        vote = {
            "slot": slot,
            "main": main if main in tokens else None,
            "thread_in": threads.get(tokens[0]),
        }
        yield {
            "host": host,
            "n_pages": n_pages,
            "support": classes[i]["support"],
            "tokens": tokens,
            **vote,
        }


def _tokenize_nodes(nodes: list[Node]) -> Iterator[int]:
    """Yield tokens for the page's start tags, text runs and end tags in document order."""
    stack = []
    for i, node in enumerate(nodes):
        while stack and stack[-1] != node.parent:
            yield ~nodes[stack.pop()].role
        yield node.role
        if node.tag != TEXT_NODE_TAG:
            stack.append(i)
    yield from (~nodes[i].role for i in reversed(stack))


def _resolve_class_nesting(
    tokens: list[int], class_by_token: dict[int, int]
) -> dict[int, tuple[list[int], int | None]]:
    """Return the token order and enclosing slot of each class that is valid on one page.

    If two classes overlap without nesting, drop the one with the higher index, which is the rarer or smaller one.
    """
    by_class = defaultdict(list)
    for token in tokens:
        by_class[class_by_token[token]].append(token)
    orders = {
        idx: list(dict.fromkeys(class_tokens)) for idx, class_tokens in by_class.items()
    }
    orders = {
        idx: order
        for idx, order in orders.items()
        if by_class[idx] == order * (len(by_class[idx]) // len(order))
    }
    while True:
        open_slots, slots = [], {}
        for token in tokens:
            if (idx := class_by_token[token]) not in orders:
                continue
            if token == orders[idx][0]:
                slots.setdefault(idx, open_slots[-1] if open_slots else None)
            elif (inner_idx := class_by_token[open_slots.pop()]) != idx:
                del orders[max(idx, inner_idx)]
                break
            if token != orders[idx][-1]:
                open_slots.append(token)
        else:
            return {idx: (order, slots[idx]) for idx, order in orders.items()}


def _extract_page_text(
    page_id: int,
    url: str,
    html: str | None,
    main: int | None,
    tokens: list[int] | None,
    threads: list | None,
) -> Iterator[dict]:
    nodes = parse_html(html or "")
    threads = dict(threads or ())
    outline = PageOutline(nodes, set(tokens or ()), threads)
    main_indices = [i for i, node in enumerate(nodes) if node.role == main]
    if tokens and not outline.titles[0]:
        # If the title and most of the prose below it match the template, it was inferred from this one article alone.
        fallback = PageOutline(nodes, (), threads)
        if (
            fallback.titles[idx := fallback.main_element()]
            and 2 * outline.prose[idx] < fallback.prose[idx]
        ):
            outline, main_indices = fallback, []
    blocks = [
        block
        for i in main_indices or [outline.main_element()]
        for block in outline.blocks(i)
    ]
    yield {
        "page_id": page_id,
        "url": url,
        "text": "\n".join(blocks),
        "from_template": bool(main_indices),
    }
