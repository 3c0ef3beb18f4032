"""Where jobs write: the configured checkpoint folder, else (local mode only) a private one."""

import pytest

from roadlake.session import checkpoint_root, fresh_folder


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, folder=None):
        self.master, self.folder = master, folder

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder + "/app"


class _Session:
    # A stand-in with just the parts of a session that checkpoint_root reads.
    def __init__(self, conf, master, folder=None):
        self.conf, self.sparkContext = _Conf(conf), _Context(master, folder)


def test_configured_folder_wins():
    s = _Session({"spark.checkpoint.dir": "hdfs:///shared/ck/"}, "yarn")
    assert checkpoint_root(s) == "hdfs:///shared/ck"
    assert fresh_folder(s, "lake").startswith("hdfs:///shared/ck/lake-")


def test_local_session_gets_one_private_folder():
    s = _Session({}, "local[4]")
    first = checkpoint_root(s)
    assert first.endswith("/app") and checkpoint_root(s) == first


def test_cluster_without_a_shared_folder_is_refused():
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session({}, "spark://master:7077"))
