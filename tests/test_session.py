"""Where writing jobs put their folders: the shared checkpoint folder, or a fresh local one for local sessions."""

import os

import pytest

from fareway.session import fresh_dir, shared_root


class StubConf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class StubContext:
    def __init__(self, master, app):
        self.master, self.applicationId, self.dirs = master, app, []

    def setCheckpointDir(self, path):
        self.dirs.append(path)


class StubSession:
    """A made-up session for the test, carrying only what the folder helpers read."""

    def __init__(self, checkpoint, master="local[2]", app="app-1"):
        self.conf = StubConf(checkpoint)
        self.sparkContext = StubContext(master, app)


def test_shared_folder_setting_wins():
    assert shared_root(StubSession("hdfs://nn/shared/ckpt/")) == "hdfs://nn/shared/ckpt"
    assert fresh_dir(StubSession("/shared"), "warehouse").startswith("/shared/warehouse-")


def test_local_session_without_setting_gets_one_folder():
    s = StubSession(None, app="app-local")
    root = shared_root(s)
    assert os.path.isdir(root) and s.sparkContext.dirs == [root]
    assert shared_root(s) == root
    assert fresh_dir(s, "a") != fresh_dir(s, "a")


def test_cluster_session_without_setting_is_refused():
    with pytest.raises(RuntimeError):
        shared_root(StubSession(None, master="yarn", app="app-cluster"))
