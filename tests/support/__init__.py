"""Test data builders and brute-force reference implementations."""

import pytest

pytest.register_assert_rewrite("tests.support.rows")
