"""Jobs refuse to store state without a shared checkpoint folder."""

import pytest

from playmart import session


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, conf, checkpoint_dir):
        self._conf, self._dir = conf, checkpoint_dir

    def getConf(self):
        return self._conf

    def getCheckpointDir(self):
        return self._dir


class _Session:
    """A stand-in exposing only the settings lookups the helpers use."""

    def __init__(self, sql=None, core=None, context_dir=None):
        self.conf = _Conf(sql or {})
        self.sparkContext = _Context(_Conf(core or {}), context_dir)


def test_no_shared_folder_is_refused():
    with pytest.raises(RuntimeError):
        session.work_dir(_Session(), "x")


def test_folder_comes_from_the_session():
    assert session.checkpoint_root(_Session(sql={"spark.checkpoint.dir": "s3a://b/ckpt/"})) == "s3a://b/ckpt"
    assert session.checkpoint_root(_Session(core={"spark.checkpoint.dir": "hdfs:///c"})) == "hdfs:///c"
    assert session.checkpoint_root(_Session(context_dir="hdfs:///d/uuid")) == "hdfs:///d/uuid"
    a, b = session.work_dir(_Session(sql={"spark.checkpoint.dir": "/shared"}), "job"), \
        session.work_dir(_Session(sql={"spark.checkpoint.dir": "/shared"}), "job")
    assert a.startswith("/shared/playmart/job/") and a != b
