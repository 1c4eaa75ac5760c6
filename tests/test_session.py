"""Where jobs keep state: the configured checkpoint folder, or a local one in local mode."""

import pytest

from eventrail import session as S


class _Conf:
    def get(self, key, default=None):
        return default

    def set(self, key, value):
        raise AssertionError("the checkpoint folder cannot be changed on a running session")


class _Context:
    def __init__(self, master):
        self.master = master
        self.folder = None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder + "/context"


class _Session:
    def __init__(self, master):
        self.conf = _Conf()
        self.sparkContext = _Context(master)


def test_local_session_without_a_folder_gets_one_and_keeps_it():
    spark = _Session("local[2]")
    first = S.checkpoint_root(spark)
    assert first.endswith("/context")
    assert S.checkpoint_root(spark) == first


def test_cluster_session_without_a_folder_is_refused():
    with pytest.raises(RuntimeError):
        S.checkpoint_root(_Session("yarn"))


def test_configured_folder_is_used(spark):
    assert S.checkpoint_root(spark)
    assert S.scratch_path(spark, "job").startswith(S.checkpoint_root(spark) + "/job-")
