"""Tasks that process multiple series or tiles must receive each one in full, regardless of Arrow batch boundaries."""

import numpy as np
import pyarrow as pa
import pytest

from fridaycast.forecasting import backtest


@pytest.mark.parametrize("batch_rows", [1, 4, 7, 100])
def test_series_are_not_split_across_batches(monkeypatch, batch_rows):
    monkeypatch.setattr(backtest, "GATHERED_ROWS", 5)
    positions = np.concatenate([np.arange(1, size + 1) for size in (3, 12, 2, 2, 9)])
    origins = pa.table({"position": positions, "wanted": positions > 1})
    tables = list(backtest._batch_complete_series(origins.to_batches(batch_rows)))
    assert pa.concat_tables(tables) == origins
    assert all(table["position"][0].as_py() == 1 for table in tables)
    assert (len(tables) > 1) == (batch_rows < len(origins))
