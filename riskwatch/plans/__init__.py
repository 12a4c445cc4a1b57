"""Jobs over the service's tables.

Each job takes a session and the folder of input tables (plus its own
parameters) and returns a DataFrame; jobs that must leave a table behind
write it under an output folder and return what they wrote.
"""
