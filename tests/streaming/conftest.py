from pathlib import Path

import pytest


@pytest.fixture
def inbox(tmp_path: Path) -> Path:
    return tmp_path / "inbox"


@pytest.fixture
def data_dir(tmp_path: Path) -> str:
    return str(tmp_path / "data")
