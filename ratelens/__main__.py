from ratelens.cli import main

main()
