WITH {{eod_merge}}
{{loaded_bars}}
