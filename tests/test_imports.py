"""Every module imports without a running Spark session."""

import importlib
import pkgutil

import txnrisk


def test_modules_import_without_spark():
    for mod in pkgutil.walk_packages(txnrisk.__path__, "txnrisk."):
        importlib.import_module(mod.name)
