"""Main text of web pages: a linear-chain conditional random field over the blocks of each page."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablero.llm.labelled_pages import labelled_pages
from tablero.llm.page_blocks import Block, page_blocks


# Sums of path weights that are remembered at a time.
MOST_PATHS = 100_000


def text_features(block: Block) -> tuple[str, ...]:
    """Length, share of linked text and closing mark of a block."""
    words = block.text.count(" ") + 1
    length = sum(words > edge for edge in (2, 5, 10, 20, 40))
    linked = round(4 * block.linked / len(block.text))
    return (f"words:{length}", f"linked:{min(linked, 4)}", f"sentence:{block.text[-1] in '.!?…'}", f"mark:{'©' in block.text}")


class BlockLabeller:
    """Weights of a chain with two labels: 0 for the page's frame, 1 for its main text."""

    def __init__(self) -> None:
        self.weights: dict[str, float] = {}  # for the main text; the frame has 0
        self.moves = np.zeros((2, 2))
        self.start = 0.0
        self._paths: dict[tuple[str, ...], float] = {}

    def score(self, block: Block) -> float:
        """How much a block alone looks like main text."""
        if (path := self._paths.get(block.path)) is None:
            if len(self._paths) >= MOST_PATHS:
                self._paths.clear()
            path = self._paths[block.path] = sum(self.weights.get(name, 0.0) for name in block.path)
        return path + sum(self.weights.get(name, 0.0) for name in text_features(block))

    def decode(self, blocks: list[Block]) -> list[bool]:
        """The most probable labels of all blocks together (Viterbi)."""
        if not blocks:
            return []
        (stay_out, enter), (leave, stay_in) = self.moves.tolist()
        back, frame, main = [], 0.0, self.start + self.score(blocks[0])
        for block in blocks[1:]:
            to_frame, to_main = main + leave > frame + stay_out, main + stay_in > frame + enter
            back.append((to_frame, to_main))
            frame, main = (
                main + leave if to_frame else frame + stay_out,
                (main + stay_in if to_main else frame + enter) + self.score(block),
            )
        labels = [main > frame]
        for choice in reversed(back):
            labels.append(choice[labels[-1]])
        return labels[::-1]


def train(pages: list[tuple[str, list[bool]]], rounds: int = 20, rate: float = 0.2, seed: int = 0) -> BlockLabeller:
    """Fit a chain to labelled pages by gradient steps on the log-likelihood of whole label sequences."""
    labeller, random = BlockLabeller(), np.random.default_rng(seed)
    data = []
    for html, labels in pages:
        blocks = page_blocks(html)
        if len(blocks) != len(labels):
            raise ValueError("a labelled page needs one label per block")
        if blocks:
            data.append(([(*block.path, *text_features(block)) for block in blocks], np.array(labels, dtype=int)))
    weights = labeller.weights
    for step in range(rounds):
        pace = rate / (1 + step)
        for number in random.permutation(len(data)):
            names, labels = data[number]
            own = np.array([[0.0, sum(weights.get(name, 0.0) for name in block)] for block in names])
            own[0, 1] += labeller.start
            single, pairs = _marginals(own, labeller.moves)
            error = labels - single[:, 1]
            for block, change in zip(names, (pace * error).tolist(), strict=True):
                for name in block:
                    weights[name] = weights.get(name, 0.0) * (1 - 1e-4) + change
            labeller.start += float(pace * error[0])
            np.add.at(pairs, (labels[:-1], labels[1:]), 1)
            labeller.moves += pace * pairs
    return labeller


def _marginals(own: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of each block, and minus the expected number of each move (forward-backward)."""
    forward, backward = own.copy(), np.zeros_like(own)
    for place in range(1, len(own)):
        forward[place] += np.logaddexp(*(forward[place - 1][:, None] + moves))
    for place in range(len(own) - 2, -1, -1):
        backward[place] = np.logaddexp(*(moves + own[place + 1] + backward[place + 1]).T)
    total = np.logaddexp(*forward[-1])
    pairs = forward[:-1, :, None] + moves + (own + backward)[1:, None, :] - total
    return np.exp(forward + backward - total), -np.exp(pairs).sum(0)


def extract_main_text(pages: DataFrame, labeller: BlockLabeller | None = None) -> DataFrame:
    """Extract the main text of every page from its whole html.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``, one row per input
    row. Blocks of the main text stand in page order, two line ends apart; white
    space inside a block is one space. NULL, empty and textless pages give an
    empty text. Other columns are not read.
    """
    labeller = labeller or train(labelled_pages())

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html in batch.column("html"):
                blocks = page_blocks(html.as_py() or "", labeller.weights)
                labels = labeller.decode(blocks)
                texts.append("\n\n".join(block.text for block, main in zip(blocks, labels, strict=True) if main))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    rows = pages.select(F.col("page_id").cast("long"), "url", "html")
    return rows.mapInArrow(extracted, "page_id long, url string, text string, n_chars long")
