"""Process complete groups in Python without loading an entire partition into memory."""

from collections.abc import Iterable, Iterator

import pandas as pd


def rebatch_by_group(
    batches: Iterable[pd.DataFrame], keys: list[str]
) -> Iterator[pd.DataFrame]:
    """Rebatch input sorted by `keys` so that no group is split across chunks.

    A chunk holds at most one batch plus one group, however many groups the partition has. Small groups
    share a chunk, which avoids the per-group call overhead of `applyInPandas`.
    """
    buffer: list[pd.DataFrame] = []
    for batch in filter(len, batches):
        last_group_start = (batch[keys] != batch[keys].iloc[-1]).any(axis=1).sum()
        if (
            last_group_start
            or buffer
            and (buffer[-1][keys].iloc[-1] != batch[keys].iloc[0]).any()
        ):
            yield pd.concat([*buffer, batch.iloc[:last_group_start]], ignore_index=True)
            buffer = []
        buffer.append(batch.iloc[last_group_start:])
    if buffer:
        yield pd.concat(buffer, ignore_index=True)
