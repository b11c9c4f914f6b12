from tests.support.fixtures import cohort, pytest_generate_tests, spark

__all__ = ["cohort", "pytest_generate_tests", "spark"]
