"""Study plans: the stages of a corridor study wired from input tables to reports."""
