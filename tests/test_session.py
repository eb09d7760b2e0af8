"""Where intermediate tables go."""

from types import SimpleNamespace

import pytest

from pricelake.session import checkpoint_root


def test_cluster_without_shared_folder_is_an_error():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default: default))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(session)
