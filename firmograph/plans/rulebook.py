"""Compiled rule dictionaries for the jobs of one process, compiled once per file version."""

from __future__ import annotations

from pyspark.sql import SparkSession

from firmograph.operators.rules import DictionaryError, Rule, dictionary_code, load_rules
from firmograph.sources.files import HadoopFiles
from firmograph.sources.dictionary_files import read_dictionary_files
from firmograph.sources.registry import Registry, table_path

_COMPILED: dict[tuple, list[Rule]] = {}


def compiled_rules(reg: Registry, code: str | None = "sk") -> list[Rule]:
    """The compiled rules of one dictionary of ``reg``'s tables folder.

    Memoised by the dictionary table's files (path, modification time, size) and the
    code, so a rewritten dictionary is compiled again and an unchanged one only once.
    """
    path = table_path(reg.tables_dir, "rule_dictionaries")
    jpath = reg.spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(reg.spark._jsc.hadoopConfiguration())
    files = []
    if fs.exists(jpath):
        files = sorted((str(st.getPath()), st.getModificationTime(), st.getLen())
                       for st in fs.listStatus(jpath))
    key = (path, tuple(files), dictionary_code(code))
    if key not in _COMPILED:
        _COMPILED[key] = load_rules(reg.dictionaries, code)
    return _COMPILED[key]


def file_rules(spark: SparkSession, path: str) -> list[Rule]:
    """The compiled rules of a dictionary kept as a JSON file; fails if it is missing or has none."""
    if not HadoopFiles(spark, path).exists(path):
        raise DictionaryError(f"no rule dictionary at {path}")
    return load_rules(read_dictionary_files(spark, {"file": path}), "file")
