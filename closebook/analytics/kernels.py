"""NumPy and pandas kernels that run on executors, for operations with no Spark SQL equivalent."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SIGN_BITS = 48


def exponential_averages(
    batches: Iterable[pd.DataFrame], fast: int, slow: int, signal: int
) -> Iterator[pd.DataFrame]:
    """Compute the fast and slow EMAs, trend and signal. Input must be sorted by symbol and date."""
    for pdf in _rebatch_by_symbol(batches):
        pdf = pdf.assign(fast=_ema(pdf, "close", fast), slow=_ema(pdf, "close", slow))
        pdf["trend"] = pdf["fast"] / pdf["slow"]
        yield pdf.assign(signal=_ema(pdf, "trend", signal)).drop(columns="close")


def _rebatch_by_symbol(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Align batches to symbol boundaries by buffering the last symbol, which may continue in the next batch."""
    buffer = None
    for batch in filter(len, batches):
        pdf = pd.concat([buffer, batch], ignore_index=True)
        is_last_symbol = pdf["symbol_id"] == pdf["symbol_id"].iloc[-1]
        buffer = pdf[is_last_symbol]
        if not is_last_symbol.all():
            yield pdf[~is_last_symbol]
    if buffer is not None:
        yield buffer


def _ema(pdf: pd.DataFrame, column: str, span: int) -> pd.Series:
    return (
        pdf.groupby("symbol_id")[column]
        .ewm(span=span, adjust=False)
        .mean()
        .droplevel(0)
    )


def _unit_vectors(returns: pd.Series) -> np.ndarray:
    """Mean-center and L2-normalize the return vectors, so their dot products are Pearson correlations."""
    vectors = np.stack(returns.to_numpy())
    vectors -= vectors.mean(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def get_num_orderings(num_blocks: np.ndarray) -> np.ndarray:
    """Return the number of hash orderings needed for each block count.

    Two similar series share one of b blocks with probability about ``b ** -0.4``. A single block needs one ordering.
    """
    return np.ceil(5 * num_blocks**0.4).astype(int) - 4


def direction_codes(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compute a random hyperplane hash of the returns per symbol and ordering, so similar series sort together."""
    for pdf in filter(len, batches):
        vectors = _unit_vectors(pdf["returns"])
        num_orderings = get_num_orderings(pdf["blocks"].to_numpy())
        for ordering in range(num_orderings.max()):
            hyperplanes = np.random.default_rng(ordering).standard_normal(
                (vectors.shape[1], _SIGN_BITS)
            )
            in_ordering = ordering < num_orderings
            hash_codes = (vectors[in_ordering] @ hyperplanes > 0) @ (
                1 << np.arange(_SIGN_BITS)
            )
            yield pdf.loc[in_ordering, ["exchange_id", "symbol_id"]].assign(
                ordering=ordering, code=hash_codes
            )


def top_correlations(block: pd.DataFrame, num_peers: int) -> pd.DataFrame:
    """Return each symbol's ``num_peers`` most correlated peers within the block."""
    block = block.sort_values("symbol_id")
    symbol_ids = block["symbol_id"].to_numpy()
    vectors = _unit_vectors(block["returns"])
    # Round so that a pair gets the same correlation in every block and identical series tie.
    correlations = (vectors @ vectors.T).round(12).clip(-1, 1)
    np.fill_diagonal(correlations, -np.inf)
    top_indices = np.argsort(-correlations, axis=1, kind="stable")[
        :, : min(num_peers, len(symbol_ids) - 1)
    ]
    return pd.DataFrame(
        {
            "symbol_id": symbol_ids.repeat(top_indices.shape[1]),
            "exchange_id": block["exchange_id"].iloc[0],
            "peer_id": symbol_ids[top_indices].ravel(),
            "correlation": np.take_along_axis(
                correlations, top_indices, axis=1
            ).ravel(),
        }
    )
