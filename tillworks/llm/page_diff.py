"""Extract the main text of web pages by diffing each against the page with the nearest URL on the same host.

Pages with similar URLs share a template. Their text lines are aligned by longest common subsequence (LCS), and shared
lines are removed as boilerplate. Markup handles the cases a diff cannot: adverts and comments are removed even though
they vary between pages, and a paragraph in a marked-up article is kept even if the neighbour quotes it.

Pages on a host with identical content lines are deduplicated to the first URL for pairing, and all get the same text.
Any number of near-duplicates is skipped when pairing, and a consecutive sequence of them is represented by its two
endpoints.

Null HTML is treated as empty. Ties between equally near URLs go to the earlier one. A page with no host, or whose host
has only duplicates of it, is extracted using markup alone. Every input row produces one output row, including
duplicates, and page length is unlimited. Only ``page_id``, ``url`` and ``html`` are read. Empty input returns no rows.
"""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict, deque
from collections.abc import Hashable, Iterable, Iterator, Sequence
from hashlib import sha256
from itertools import batched, chain, groupby
from operator import itemgetter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    inline_outer,
    isnotnull,
    isnull,
    lag,
    lead,
    length,
    lit,
    lower,
    min_by,
    regexp_extract,
    sequence,
    struct,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from tillworks.llm.html_lines import Line, extract_text_lines
from tillworks.llm.sampling import uniform
from tillworks.llm.texts import map_texts, or_empty, shuffle_partitions
from tillworks.sources.workspace import Stager, new_staging_path, stage, staging

RUNS_PER_PARTITION = 16
MIN_PAGES_PER_RUN = 16
PAGES_PER_BATCH = 64
# Initial search radius: the number of pages compared on each side of a page, in URL order.
REACH = 3
# The search radius grows by this factor after each round that finds only near-duplicates.
WIDENING = 8
# A page is not a near-duplicate if the words its neighbour lacks add up to a short sentence, for any template size.
MIN_OWN_LETTERS = 25
# On a small page fewer letters are enough, if the non-template lines make up this fraction of its text.
AMPLE_OWN_SHARE = 0.1

# ``kept`` is a mask over the content lines that were compared with the paired page. It is null for unpaired pages.
_PAIRING = {
    "paired_with": pa.int64(),
    "n_shared_lines": pa.int64(),
    "kept": pa.list_(pa.bool_()),
}
_IDENTITY = {"host": pa.string(), "digest": pa.binary()}
_PAIRED_NEARBY = pa.schema(
    _IDENTITY
    | _PAIRING
    | {
        "run": pa.int32(),
        "ends_so_far": pa.int64(),
        "is_end": pa.bool_(),
        "is_open": pa.bool_(),
    }
)
_PAIRED_AFAR = pa.schema(
    _IDENTITY | _PAIRING | {"agreement": pa.int64(), "step": pa.int64()}
)
_HOST_AND_PATH = (
    r"^\s*(?:[A-Za-z][\w+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)[^/?#]*([^#]*)"
)
_OUTLINE = (
    "digest binary, hashes array<long>, texts array<string>, protected array<boolean>"
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return (page_id, url, text, n_chars, paired_with, n_shared_lines), with ``text`` blocks joined by two newlines.

    Pages are parsed map-side, so no HTML is shuffled. They are parsed twice, once for pairing and once for
    extraction, to avoid storing the text. Pairing works on short runs of consecutive URLs, so a host of any size is
    distributed across the cluster.
    """
    spark = pages.sparkSession
    host, path = (
        regexp_extract(or_empty("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    with_url_parts = pages.select(
        col("page_id").cast("long"),
        "url",
        lower(host).alias("host"),
        path.alias("path"),
        "html",
    )
    outline = map_texts(lambda htmls: map(_parse_page, htmls), _OUTLINE, "html")
    parsed = with_url_parts.withColumn("outline", outline).select(
        "page_id", "url", "host", "path", "outline.*"
    )
    with staging(spark, "page-outlines") as store:
        distinct = store(_deduplicate_pages(parsed.where(col("host") != "")))
        pairings = stage(
            _find_pairings(distinct, store), new_staging_path(spark, "page-pairings")
        )

    contents = parsed.select(
        "page_id", "url", *_IDENTITY, array_remove("texts", "").alias("texts")
    )
    text = array_join(
        F.filter("texts", lambda _, i: coalesce(get("kept", i), lit(True))), "\n\n"
    )
    extracted = (
        contents.join(pairings, list(_IDENTITY), "left")
        .withColumn("text", text)
        .fillna({"n_shared_lines": 0})
    )
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "paired_with", "n_shared_lines"
    )


def lcs_positions(
    lines: Sequence[Hashable], other_lines: Sequence[Hashable]
) -> list[int]:
    """Return the positions in ``lines`` of a longest common subsequence with ``other_lines``."""
    common = set(other_lines).intersection(lines)
    positions = [position for position, line in enumerate(lines) if line in common]
    line_ids = {lines[position]: position for position in positions}
    left, right = (
        [line_ids[line] for line in side if line in common]
        for side in (lines, other_lines)
    )
    return [positions[index] for index in _align(left, right)]


def _align(left: list[int], right: list[int]) -> list[int]:
    """Return the LCS positions in ``left`` using Hirschberg's linear-space algorithm.

    The common prefix and suffix are matched directly.
    """
    prefix_len = len(commonprefix([left, right]))
    suffix_len = len(commonprefix([left[prefix_len:][::-1], right[prefix_len:][::-1]]))
    left_inner = left[prefix_len : len(left) - suffix_len]
    right_inner = right[prefix_len : len(right) - suffix_len]
    if len(left_inner) < 2 or not right_inner:
        matched = [0] if left_inner and left_inner[0] in right_inner else []
    else:
        mid = len(left_inner) // 2
        split = int(
            (
                _lcs_lengths(left_inner[:mid], right_inner)
                + _lcs_lengths(left_inner[mid:][::-1], right_inner[::-1])[::-1]
            ).argmax()
        )
        matched = _align(left_inner[:mid], right_inner[:split]) + [
            mid + index for index in _align(left_inner[mid:], right_inner[split:])
        ]
    return [
        *range(prefix_len),
        *(prefix_len + index for index in matched),
        *range(len(left) - suffix_len, len(left)),
    ]


def _lcs_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length of ``left`` and each prefix of ``right``."""
    lengths = np.zeros(len(right) + 1, np.int32)
    right = np.array(right, np.int32)
    for line_id in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == line_id))
        )
    return lengths


def _deduplicate_pages(parsed: DataFrame) -> DataFrame:
    """Return (host, digest, page) for the first page per host and digest. Omit texts if no line is removable."""
    has_removable_lines = array_contains(
        zip_with(
            "texts",
            "protected",
            lambda text, is_protected: (text != "") & ~is_protected,
        ),
        True,
    )
    texts = when(has_removable_lines, col("texts")).otherwise(array()).alias("texts")
    page = struct("path", "page_id", "hashes", "protected", texts).alias("page")
    return (
        parsed.select(*_IDENTITY, page)
        .groupBy(*_IDENTITY)
        .agg(F.min("page").alias("page"))
    )


def _find_pairings(distinct: DataFrame, store: Stager) -> DataFrame:
    """Return (host, digest, paired_with, n_shared_lines, kept) for each page in ``distinct`` that can be paired."""
    sort_key = concat(
        concat_ws("\0", "host", "path", "page_id", lit("")).cast("binary"), "digest"
    )
    keyed = distinct.select(*_IDENTITY, "page.*").withColumn("key", sort_key)
    assigned = keyed.withColumn("places", _run_assignments(keyed)).select(
        *keyed.columns, inline_outer("places")
    )
    partitioned = assigned.drop("key").repartitionById(
        shuffle_partitions(distinct.sparkSession), "run"
    )
    local_pairings = store(
        partitioned.sortWithinPartitions("run", sort_key).mapInArrow(
            _pair_runs, from_arrow_schema(_PAIRED_NEARBY)
        )
    )
    pairings = local_pairings.select(*_IDENTITY, *_PAIRING)
    if not local_pairings.where("is_open").isEmpty():
        for distant_pairings in _find_distant_pairings(local_pairings, distinct, store):
            pairings = pairings.unionByName(distant_pairings)
    return pairings.where(isnotnull("kept"))


def _find_distant_pairings(
    local_pairings: DataFrame, distinct: DataFrame, store: Stager
) -> Iterator[DataFrame]:
    """Widen the search for pages with only near-duplicate neighbours until each is paired or its host is exhausted.

    Only the endpoints of near-duplicate sequences are indexed and probed, so any such sequence is skipped in one step.
    """
    runs = local_pairings.groupBy("host", "run").agg(F.max("ends_so_far").alias("ends"))
    run_offset = F.sum("ends").over(Window.partitionBy("host").orderBy("run")) - col(
        "ends"
    )
    runs = runs.join(
        local_pairings.where("is_open").select("host").distinct(), "host"
    ).withColumn("before", run_offset)
    indexed = (
        local_pairings.where("is_end OR is_open")
        .join(runs, ["host", "run"])
        .join(distinct, list(_IDENTITY))
    )
    indexed = store(
        indexed.selectExpr(
            *_IDENTITY, "page", "is_end", "is_open", "before + ends_so_far AS place"
        )
    )
    endpoints = indexed.where("is_end").selectExpr("host", "place", "page AS other")

    unpaired, min_distance, max_distance = indexed.where("is_open"), 0, REACH
    while not unpaired.isEmpty():
        offsets = F.filter(
            sequence(lit(-max_distance), lit(max_distance)),
            lambda offset: F.abs(offset) >= min_distance,
        )
        probes = unpaired.withColumn("step", explode(offsets)).withColumn(
            "place", col("place") + col("step")
        )
        candidates = probes.join(endpoints, ["host", "place"]).mapInArrow(
            _pair_probes, from_arrow_schema(_PAIRED_AFAR)
        )
        sort_key = struct(
            isnull("kept"), -col("agreement"), F.abs(col("step") - 0.5), "step"
        )
        best_pairings = store(
            candidates.groupBy(*_IDENTITY).agg(
                min_by(struct(*_PAIRING), sort_key).alias("pairing")
            )
        )
        yield best_pairings.select(*_IDENTITY, "pairing.*")
        unpaired = indexed.join(
            best_pairings.where(isnull("pairing.kept")), list(_IDENTITY), "left_semi"
        )
        min_distance, max_distance = max_distance + 1, max_distance * WIDENING


def _run_assignments(pages: DataFrame) -> Column:
    """Build an array column of (run, is_own) with each page's own run and any other run within ``REACH`` of it.

    The overlap gives every page all its neighbours, so the result does not depend on the run boundaries. Only a few
    keys per run are collected to the driver, and the number of runs is capped in proportion to the partition count.
    """
    n_pages = pages.count()
    n_runs = min(
        RUNS_PER_PARTITION * shuffle_partitions(pages.sparkSession),
        n_pages // MIN_PAGES_PER_RUN,
    )
    sampled = (
        pages.select("key")
        .where(uniform("key") * n_pages < 4 * n_runs)
        .take(8 * n_runs)
    )
    boundaries = sorted({bytes(row.key) for row in sampled})[::4]

    @arrow_udf("int")
    def get_run_id(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(boundaries, key) for key in keys.to_pylist()], pa.int32()
        )

    run_window = Window.partitionBy("run").orderBy("key")
    at_edge = isnull(lag("key", REACH).over(run_window)) | isnull(
        lead("key", REACH).over(run_window)
    )
    flagged = pages.select("key", get_run_id("key").alias("run")).withColumn(
        "at_edge", at_edge
    )
    edge_keys = sorted(bytes(row.key) for row in flagged.where("at_edge").collect())
    overlapping_runs = defaultdict(list)
    for left_run, boundary in enumerate(boundaries):
        boundary_idx = bisect_left(edge_keys, boundary)
        for key in set(edge_keys[max(0, boundary_idx - REACH) : boundary_idx + REACH]):
            overlapping_runs[key].append(left_run + (key < boundary))

    def get_assignments(key: bytes) -> list[tuple[int, bool]]:
        return [
            (bisect_right(boundaries, key), True),
            *((run, False) for run in overlapping_runs.get(key, ())),
        ]

    @arrow_udf("array<struct<run: int, is_own: boolean>>")
    def assign_runs(keys: pa.Array) -> pa.Array:
        assignment_type = pa.struct({"run": pa.int32(), "is_own": pa.bool_()})
        return pa.array(
            map(get_assignments, keys.to_pylist()), pa.list_(assignment_type)
        )

    return assign_runs("key")


def _parse_page(html: bytes) -> tuple[bytes, list[int], list[str], list[bool]]:
    """Parse HTML into (digest, hashes, texts, protected), where the digest covers the content lines.

    The lists hold each line's hash, its text (empty if excluded by markup), and whether it is kept even when shared.
    """
    lines = extract_text_lines(html.decode(errors="replace"))
    content_positions = _content_positions(lines)
    texts = [
        line.text if position in content_positions else ""
        for position, line in enumerate(lines)
    ]
    protected = list(map(_is_article_prose, lines))
    digest = sha256(
        "\n".join(
            f"{is_protected:d}{text}"
            for text, is_protected in zip(texts, protected)
            if text
        ).encode()
    ).digest()
    return (
        digest[:16],
        [xxh3_64_intdigest(line.text.encode()) - 2**63 for line in lines],
        texts,
        protected,
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    chunks = (
        batch.slice(offset, PAGES_PER_BATCH)
        for batch in batches
        for offset in range(0, len(batch), PAGES_PER_BATCH)
    )
    return chain.from_iterable(chunk.to_pylist() for chunk in chunks)


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(chunk, schema)
        for chunk in batched(rows, PAGES_PER_BATCH)
    )


def _pair_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    host_groups = groupby(_rows(batches), itemgetter("run", "host"))
    return _to_record_batches(
        chain.from_iterable(_pair_neighbours(pages) for _, pages in host_groups),
        _PAIRED_NEARBY,
    )


def _pair_neighbours(pages: Iterable[dict]) -> Iterator[dict]:
    """Pair each page with the neighbour that shares the longest path prefix, skipping near-duplicates.

    ``is_open`` marks an unpaired page whose host may have more candidates. ``is_end`` is true unless the page lies
    between two near-duplicates of itself.
    """
    n_endpoints = 0
    for page, neighbours in _with_neighbours(pages):
        if page["is_own"]:
            candidates = sorted(
                filter(None, neighbours),
                key=lambda other: -_common_path_prefix_length(page, other),
            )
            pairing = next(
                (
                    _diff_pages(page, other)
                    for other in candidates
                    if not _is_near_duplicate(page, other)
                ),
                {},
            )
            needs_wider_search = not pairing and any(neighbours[-2:])
            is_endpoint = not all(
                other
                and _is_near_duplicate(page, other)
                and _is_near_duplicate(other, page)
                for other in neighbours[:2]
            )
            n_endpoints += is_endpoint
            yield page | pairing | {
                "ends_so_far": n_endpoints,
                "is_end": is_endpoint,
                "is_open": needs_wider_search,
            }


def _pair_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def evaluate_probe(probe: dict) -> dict:
        page, other = probe["page"], probe["other"]
        return (
            probe
            | ({} if _is_near_duplicate(page, other) else _diff_pages(page, other))
            | {"agreement": _common_path_prefix_length(page, other)}
        )

    return _to_record_batches(map(evaluate_probe, _rows(batches)), _PAIRED_AFAR)


def _with_neighbours(pages: Iterable[dict]) -> Iterator[tuple[dict, list[dict | None]]]:
    """Yield each page with its neighbours, nearest first and None where missing. Only a sliding window is buffered."""
    window = deque([None] * REACH, 2 * REACH + 1)
    neighbour_indices = sorted(range(window.maxlen), key=lambda i: abs(i - REACH))[1:]
    for next_page in chain(pages, [None] * REACH):
        window.append(next_page)
        if len(window) == window.maxlen:
            yield window[REACH], [window[i] for i in neighbour_indices]


def _common_path_prefix_length(page: dict, other: dict) -> int:
    return len(commonprefix([page["path"], other["path"]]))


def _template_positions(page: dict, other: dict) -> set[int]:
    """Return the positions of the page's boilerplate: the unprotected lines in its LCS with ``other``."""
    return {
        i
        for i in lcs_positions(page["hashes"], other["hashes"])
        if not page["protected"][i]
    }


def _is_near_duplicate(page: dict, other: dict) -> bool:
    """Return whether the page adds only trivial text to ``other``, such as a timestamp or a label.

    In that case the shared lines include the article itself. A word containing digits, such as a time or a session
    id, counts as one letter.
    """
    if not page["texts"]:
        return False
    new_words = _unshared_words(page, other) - _unshared_words(other, page)
    if (
        sum(len(word) if word.isalpha() else 1 for word in new_words.elements())
        >= MIN_OWN_LETTERS
    ):
        return False
    template_positions = _template_positions(page, other)
    remaining_texts = [
        text for i, text in enumerate(page["texts"]) if i not in template_positions
    ]
    return sum(map(len, remaining_texts)) < AMPLE_OWN_SHARE * sum(
        map(len, page["texts"])
    )


def _unshared_words(page: dict, other: dict) -> Counter:
    """Count the words in the page's content lines, excluding lines that also appear in ``other``."""
    other_hashes = set(other["hashes"])
    unshared_texts = (
        text
        for line_hash, text in zip(page["hashes"], page["texts"])
        if line_hash not in other_hashes
    )
    return Counter(re.findall(r"\w+", " ".join(unshared_texts)))


def _diff_pages(page: dict, other: dict) -> dict:
    template_positions = _template_positions(page, other)
    keep_mask = [
        i not in template_positions for i, text in enumerate(page["texts"]) if text
    ]
    return {
        "paired_with": other["page_id"],
        "n_shared_lines": len(template_positions),
        "kept": keep_mask,
    }


def _content_positions(lines: list[Line]) -> set[int]:
    """Select content line positions by markup: the article, else the main section, else all but link lists."""
    candidates = {
        position: line for position, line in enumerate(lines) if not line.in_furniture
    }
    return (
        {position for position, line in candidates.items() if line.in_article}
        or {position for position, line in candidates.items() if line.in_main}
        or {position for position, line in candidates.items() if not line.is_links}
    )


def _is_article_prose(line: Line) -> bool:
    return line.is_prose and (line.in_article or line.in_main) and not line.in_furniture
