from leadoff.cli import main

main()
