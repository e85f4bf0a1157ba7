from dishworth import cli
from dishworth.llm import jobs

cli.main(jobs=cli.get_module_jobs(jobs))
