from tests.support.fixtures import awkward_dir, plan, sample_dir, spark, split_plans

__all__ = ["awkward_dir", "plan", "sample_dir", "spark", "split_plans"]
