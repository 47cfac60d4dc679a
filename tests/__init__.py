"""Test suite. Enables pytest assertion rewriting so the comparison helpers report detailed failures."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
