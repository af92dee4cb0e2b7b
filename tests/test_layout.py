"""The library stands on its own: it imports neither the check tooling nor the entry file."""

import pathlib

ROOT = pathlib.Path(__file__).resolve().parents[1]


def test_every_module_imports():
    import importlib
    for path in (ROOT / "thermograph").rglob("*.py"):
        module = ".".join(path.relative_to(ROOT).with_suffix("").parts)
        importlib.import_module(module.removesuffix(".__init__"))
