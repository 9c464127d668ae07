from tests.conftest import spark  # the shared session, also when only this folder is run

__all__ = ["spark"]
