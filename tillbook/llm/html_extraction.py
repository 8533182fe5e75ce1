"""Extract the main text of web pages with a conditional random field (CRF) over their leaf blocks."""

from __future__ import annotations

from collections.abc import Iterator
from difflib import SequenceMatcher

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, xxhash64

from tillbook.llm.crf import ChainCrf, fit_crf
from tillbook.llm.frames import bounded_sample, utf8_bytes, with_computed_columns
from tillbook.llm.html_blocks import extract_block_features, parse_blocks
from tillbook.llm.html_layouts import PageGenerator
from tillbook.session import materialize


def extract_main_text(pages: DataFrame, model: ChainCrf) -> DataFrame:
    """Parse each full ``html`` and add ``text``: the blocks classified as main content, one per line, in page order.

    Character references are decoded, and whitespace within a block, including line breaks, collapses to one space.
    Malformed HTML is parsed leniently. The text is empty if the page is null or has no main content.
    """

    def extract_batch(html_batch: list[bytes]) -> Iterator[tuple[str]]:
        for html in html_batch:
            blocks = parse_blocks(html.decode(errors="replace"))
            yield (
                "\n".join(
                    block.text
                    for block, is_main in zip(
                        blocks, model.decode(extract_block_features(blocks))
                    )
                    if is_main
                ),
            )

    return with_computed_columns(
        pages, "text string", extract_batch, utf8_bytes("html")
    )


def train_extractor(
    labelled_pages: DataFrame, max_pages: int = 1200, max_bytes: int = 16 << 20
) -> ChainCrf:
    """Train a CRF on ``html`` and ``main_text`` (one block per line), skipping rows where ``main_text`` is null.

    The model is fitted on a sample capped at ``max_pages`` distinct pages and ``max_bytes`` of HTML.
    """

    def build_sequences(
        html_batch: list[bytes], main_texts: list[str]
    ) -> Iterator[tuple[list]]:
        for html, main_text in zip(html_batch, main_texts):
            blocks = parse_blocks(html.decode(errors="replace"))
            matcher = SequenceMatcher(
                None,
                [block.text for block in blocks],
                main_text.split("\n"),
                autojunk=False,
            )
            main_indices = {
                match.a + offset
                for match in matcher.get_matching_blocks()
                for offset in range(match.size)
            }
            yield (
                [
                    (" ".join(features), index in main_indices)
                    for index, features in enumerate(extract_block_features(blocks))
                ],
            )

    examples = labelled_pages.filter("main_text IS NOT NULL").select(
        utf8_bytes("html").alias("text"), "main_text"
    )
    sample_df = bounded_sample(examples, max_pages, max_bytes)
    schema = "chain array<struct<features: string, is_main: boolean>>"
    sequences_df = with_computed_columns(
        sample_df, schema, build_sequences, col("text"), col("main_text")
    ).select("draw", "chain")
    rows = sorted(sequences_df.collect())
    return fit_crf(
        [
            [(features.split(), is_main) for features, is_main in row.chain]
            for row in rows
        ]
    )


def synthesize_labelled_pages(
    pages: DataFrame, n_pages: int = 1200, max_bytes: int = 16 << 20
) -> DataFrame:
    """Generate about ``n_pages`` synthetic ``(html, main_text)`` training rows from an unlabelled crawl.

    Text from a sample of ``pages``, capped at ``n_pages`` and ``max_bytes`` of HTML, is rendered in random layouts.
    """

    def generate_pages(
        html_batch: list[bytes], seeds: list[int]
    ) -> Iterator[tuple[str | None, str | None]]:
        for html, seed in zip(html_batch, seeds):
            words = " ".join(
                block.text for block in parse_blocks(html.decode(errors="replace"))
            ).split()
            generator = PageGenerator(words, seed)
            yield (
                (generator.html(), "\n".join(generator.main_text))
                if words
                else (None, None)
            )

    sample_df = materialize(
        bounded_sample(
            pages.select(utf8_bytes("html").alias("text")), n_pages, max_bytes
        )
    )
    layout_ids = explode(sequence(lit(1), lit(n_pages // max(1, sample_df.count()))))
    exploded_df = sample_df.withColumn("layout", layout_ids)
    synthetic_df = with_computed_columns(
        exploded_df,
        "html string, main_text string",
        generate_pages,
        col("text"),
        xxhash64("draw", "layout"),
    )
    return materialize(synthetic_df.select("html", "main_text"))
