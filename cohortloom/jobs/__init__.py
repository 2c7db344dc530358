"""Ready-made jobs. Each takes a session and the folder of input tables, and returns a DataFrame.

A job that stores something takes an `output_dir`. Without one it writes to a scratch folder that
lasts as long as the application. Jobs on a study take a `design`, by default the pancreas study
from the supplied case list, and leave out the patients that other studies in `output_dir` have used.
"""
