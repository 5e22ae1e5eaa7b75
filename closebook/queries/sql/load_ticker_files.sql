WITH {{history_merge}}
{{loaded_bars}}
